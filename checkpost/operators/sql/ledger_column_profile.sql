WITH pairs AS (
  SELECT 0 AS pos, 'stop_date' AS column_name, strftime(stop_date, '%Y-%m-%d') AS value FROM police_logs
  UNION ALL SELECT 1 AS pos, 'stop_time' AS column_name, CAST(stop_time AS VARCHAR) AS value FROM police_logs
  UNION ALL SELECT 2 AS pos, 'country_name' AS column_name, CAST(country_name AS VARCHAR) AS value FROM police_logs
  UNION ALL SELECT 3 AS pos, 'driver_gender' AS column_name, CAST(driver_gender AS VARCHAR) AS value FROM police_logs
  UNION ALL SELECT 4 AS pos, 'driver_age' AS column_name, CAST(driver_age AS VARCHAR) AS value FROM police_logs
  UNION ALL SELECT 5 AS pos, 'violation' AS column_name, CAST(violation AS VARCHAR) AS value FROM police_logs
  UNION ALL SELECT 6 AS pos, 'search_conducted' AS column_name, CASE WHEN search_conducted THEN 'true' WHEN NOT search_conducted THEN 'false' END AS value FROM police_logs
  UNION ALL SELECT 7 AS pos, 'search_type' AS column_name, CAST(search_type AS VARCHAR) AS value FROM police_logs
  UNION ALL SELECT 8 AS pos, 'stop_outcome' AS column_name, CAST(stop_outcome AS VARCHAR) AS value FROM police_logs
  UNION ALL SELECT 9 AS pos, 'is_arrested' AS column_name, CASE WHEN is_arrested THEN 'true' WHEN NOT is_arrested THEN 'false' END AS value FROM police_logs
  UNION ALL SELECT 10 AS pos, 'stop_duration' AS column_name, CAST(stop_duration AS VARCHAR) AS value FROM police_logs
  UNION ALL SELECT 11 AS pos, 'drug_related_stop' AS column_name, CASE WHEN drug_related_stop THEN 'true' WHEN NOT drug_related_stop THEN 'false' END AS value FROM police_logs
  UNION ALL SELECT 12 AS pos, 'vehicle_number' AS column_name, CAST(vehicle_number AS VARCHAR) AS value FROM police_logs
  UNION ALL SELECT 13 AS pos, 'driver_race' AS column_name, CAST(driver_race AS VARCHAR) AS value FROM police_logs
), vc AS (
  SELECT pos, column_name, value, count(*) AS n FROM pairs GROUP BY ALL
), top AS (
  SELECT pos, value, n, row_number() OVER (PARTITION BY pos ORDER BY n DESC, value ASC) AS rk FROM vc WHERE value IS NOT NULL
)
SELECT vc.column_name,
       CAST(coalesce(sum(CASE WHEN vc.value IS NULL THEN vc.n END), 0) AS BIGINT) AS null_count,
       CAST(count(vc.value) AS BIGINT) AS distinct_count,
       any_value(t.value) AS top_value,
       CAST(coalesce(any_value(t.n), 0) AS BIGINT) AS top_count
FROM vc LEFT JOIN (SELECT * FROM top WHERE rk = 1) t ON t.pos = vc.pos
GROUP BY vc.pos, vc.column_name
