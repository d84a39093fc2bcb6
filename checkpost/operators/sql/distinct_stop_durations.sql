SELECT DISTINCT stop_duration FROM police_logs WHERE stop_duration IS NOT NULL
