SELECT TRY_CAST(substr(stop_time, 1, 2) AS BIGINT) AS peak_hour, count(*) AS cnt
FROM police_logs GROUP BY 1 ORDER BY cnt DESC, peak_hour ASC NULLS FIRST LIMIT 1
