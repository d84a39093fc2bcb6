SELECT CAST(year(stop_date) AS BIGINT) AS year, CAST(month(stop_date) AS BIGINT) AS month,
       TRY_CAST(substr(stop_time, 1, 2) AS BIGINT) AS hour, count(*) AS total_stops
FROM police_logs GROUP BY 1, 2, 3
