WITH a AS (
  SELECT (CASE WHEN count((CASE WHEN stop_duration IS NULL THEN NULL ELSE coalesce(TRY_CAST(nullif(regexp_extract(ltrim(stop_duration), '^([0-9]+(\.[0-9]+)?)', 1), '') AS DECIMAL(38,10)), CAST(0 AS DECIMAL(38,10))) END)) > 0 THEN CAST((2 * CAST(sum((CASE WHEN stop_duration IS NULL THEN NULL ELSE coalesce(TRY_CAST(nullif(regexp_extract(ltrim(stop_duration), '^([0-9]+(\.[0-9]+)?)', 1), '') AS DECIMAL(38,10)), CAST(0 AS DECIMAL(38,10))) END)) * 10000000000 AS HUGEINT) * 100 + count((CASE WHEN stop_duration IS NULL THEN NULL ELSE coalesce(TRY_CAST(nullif(regexp_extract(ltrim(stop_duration), '^([0-9]+(\.[0-9]+)?)', 1), '') AS DECIMAL(38,10)), CAST(0 AS DECIMAL(38,10))) END)) * 10000000000) // (2 * count((CASE WHEN stop_duration IS NULL THEN NULL ELSE coalesce(TRY_CAST(nullif(regexp_extract(ltrim(stop_duration), '^([0-9]+(\.[0-9]+)?)', 1), '') AS DECIMAL(38,10)), CAST(0 AS DECIMAL(38,10))) END)) * 10000000000) AS DOUBLE) / 100 END) AS d, (CASE WHEN count(driver_age) > 0 THEN sign(sum(CAST(driver_age AS HUGEINT))) * CAST((2 * abs(sum(CAST(driver_age AS HUGEINT))) * 10 + count(driver_age)) // (2 * count(driver_age)) AS DOUBLE) / 10 END) AS g,
         CASE WHEN count(*) > 0 THEN (CAST((2 * CAST(count_if(coalesce(is_arrested, false)) AS HUGEINT) * 10000 + (count(*))) // (2 * (count(*))) AS DOUBLE) / 100) END AS r
  FROM police_logs
), h AS (
  SELECT TRY_CAST(substr(stop_time, 1, 2) AS BIGINT) AS hour, count(*) AS n FROM police_logs GROUP BY 1 ORDER BY n DESC, hour ASC NULLS FIRST LIMIT 1
), v AS (
  SELECT violation, count(*) AS n FROM police_logs GROUP BY 1 ORDER BY n DESC, violation ASC NULLS FIRST LIMIT 1
)
SELECT coalesce(printf('%.2f', a.d) || ' min', 'N/A') AS average_stop_duration,
       coalesce(printf('%.1f', a.g) || ' yrs', 'N/A') AS avg_driver_age,
       coalesce(printf('%.2f', a.r) || '%', 'N/A') AS arrest_rate,
       coalesce(CAST((SELECT hour FROM h) AS VARCHAR) || ':00', 'N/A') AS peak_stop_hour,
       coalesce((SELECT violation FROM v), 'N/A') AS top_violation
FROM a
