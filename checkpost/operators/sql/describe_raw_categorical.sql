WITH pairs AS (
SELECT 0 AS pos, 'stop_date' AS column_name, CASE WHEN stop_date IN ('', 'NA', 'N/A', 'NaN', 'NULL', 'None') THEN NULL ELSE stop_date END AS value FROM raw_stops
UNION ALL
SELECT 1 AS pos, 'stop_time' AS column_name, CASE WHEN stop_time IN ('', 'NA', 'N/A', 'NaN', 'NULL', 'None') THEN NULL ELSE stop_time END AS value FROM raw_stops
UNION ALL
SELECT 2 AS pos, 'country_name' AS column_name, CASE WHEN country_name IN ('', 'NA', 'N/A', 'NaN', 'NULL', 'None') THEN NULL ELSE country_name END AS value FROM raw_stops
UNION ALL
SELECT 3 AS pos, 'driver_gender' AS column_name, CASE WHEN driver_gender IN ('', 'NA', 'N/A', 'NaN', 'NULL', 'None') THEN NULL ELSE driver_gender END AS value FROM raw_stops
UNION ALL
SELECT 4 AS pos, 'driver_age' AS column_name, CASE WHEN driver_age IN ('', 'NA', 'N/A', 'NaN', 'NULL', 'None') THEN NULL ELSE driver_age END AS value FROM raw_stops
UNION ALL
SELECT 5 AS pos, 'driver_race' AS column_name, CASE WHEN driver_race IN ('', 'NA', 'N/A', 'NaN', 'NULL', 'None') THEN NULL ELSE driver_race END AS value FROM raw_stops
UNION ALL
SELECT 6 AS pos, 'violation_raw' AS column_name, CASE WHEN violation_raw IN ('', 'NA', 'N/A', 'NaN', 'NULL', 'None') THEN NULL ELSE violation_raw END AS value FROM raw_stops
UNION ALL
SELECT 7 AS pos, 'violation' AS column_name, CASE WHEN violation IN ('', 'NA', 'N/A', 'NaN', 'NULL', 'None') THEN NULL ELSE violation END AS value FROM raw_stops
UNION ALL
SELECT 8 AS pos, 'search_conducted' AS column_name, CASE WHEN search_conducted IN ('', 'NA', 'N/A', 'NaN', 'NULL', 'None') THEN NULL ELSE search_conducted END AS value FROM raw_stops
UNION ALL
SELECT 9 AS pos, 'search_type' AS column_name, CASE WHEN search_type IN ('', 'NA', 'N/A', 'NaN', 'NULL', 'None') THEN NULL ELSE search_type END AS value FROM raw_stops
UNION ALL
SELECT 10 AS pos, 'stop_outcome' AS column_name, CASE WHEN stop_outcome IN ('', 'NA', 'N/A', 'NaN', 'NULL', 'None') THEN NULL ELSE stop_outcome END AS value FROM raw_stops
UNION ALL
SELECT 11 AS pos, 'is_arrested' AS column_name, CASE WHEN is_arrested IN ('', 'NA', 'N/A', 'NaN', 'NULL', 'None') THEN NULL ELSE is_arrested END AS value FROM raw_stops
UNION ALL
SELECT 12 AS pos, 'stop_duration' AS column_name, CASE WHEN stop_duration IN ('', 'NA', 'N/A', 'NaN', 'NULL', 'None') THEN NULL ELSE stop_duration END AS value FROM raw_stops
UNION ALL
SELECT 13 AS pos, 'drugs_related_stop' AS column_name, CASE WHEN drugs_related_stop IN ('', 'NA', 'N/A', 'NaN', 'NULL', 'None') THEN NULL ELSE drugs_related_stop END AS value FROM raw_stops
UNION ALL
SELECT 14 AS pos, 'vehicle_number' AS column_name, CASE WHEN vehicle_number IN ('', 'NA', 'N/A', 'NaN', 'NULL', 'None') THEN NULL ELSE vehicle_number END AS value FROM raw_stops
), vc AS (
  SELECT pos, column_name, value, count(*) AS n FROM pairs WHERE value IS NOT NULL GROUP BY ALL
), names AS (
  SELECT DISTINCT pos, column_name FROM pairs
), top AS (
  SELECT pos, value, n, row_number() OVER (PARTITION BY pos ORDER BY n DESC, value ASC) AS rk FROM vc
)
SELECT names.column_name,
       CAST(coalesce((SELECT sum(n) FROM vc WHERE vc.pos = names.pos), 0) AS BIGINT) AS non_null_count,
       CAST((SELECT count(*) FROM vc WHERE vc.pos = names.pos) AS BIGINT) AS distinct_count,
       (SELECT value FROM top WHERE top.pos = names.pos AND rk = 1) AS top_value,
       CAST((SELECT n FROM top WHERE top.pos = names.pos AND rk = 1) AS BIGINT) AS top_count
FROM names
