SELECT violation, count(*) AS total_stops FROM police_logs WHERE driver_age < 25 GROUP BY violation
