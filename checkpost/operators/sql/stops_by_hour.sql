SELECT TRY_CAST(substr(stop_time, 1, 2) AS BIGINT) AS hour_of_day, count(*) AS total_stops FROM police_logs GROUP BY 1
