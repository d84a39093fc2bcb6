WITH marked AS (
  SELECT
    CASE WHEN stop_date IN ('', 'NA', 'N/A', 'NaN', 'NULL', 'None') THEN NULL ELSE stop_date END AS stop_date,
    CASE WHEN stop_time IN ('', 'NA', 'N/A', 'NaN', 'NULL', 'None') THEN NULL ELSE stop_time END AS stop_time,
    CASE WHEN country_name IN ('', 'NA', 'N/A', 'NaN', 'NULL', 'None') THEN NULL ELSE country_name END AS country_name,
    CASE WHEN driver_gender IN ('', 'NA', 'N/A', 'NaN', 'NULL', 'None') THEN NULL ELSE driver_gender END AS driver_gender,
    CASE WHEN driver_age IN ('', 'NA', 'N/A', 'NaN', 'NULL', 'None') THEN NULL ELSE driver_age END AS driver_age,
    CASE WHEN driver_race IN ('', 'NA', 'N/A', 'NaN', 'NULL', 'None') THEN NULL ELSE driver_race END AS driver_race,
    CASE WHEN violation_raw IN ('', 'NA', 'N/A', 'NaN', 'NULL', 'None') THEN NULL ELSE violation_raw END AS violation_raw,
    CASE WHEN violation IN ('', 'NA', 'N/A', 'NaN', 'NULL', 'None') THEN NULL ELSE violation END AS violation,
    CASE WHEN search_conducted IN ('', 'NA', 'N/A', 'NaN', 'NULL', 'None') THEN NULL ELSE search_conducted END AS search_conducted,
    CASE WHEN search_type IN ('', 'NA', 'N/A', 'NaN', 'NULL', 'None') THEN NULL ELSE search_type END AS search_type,
    CASE WHEN stop_outcome IN ('', 'NA', 'N/A', 'NaN', 'NULL', 'None') THEN NULL ELSE stop_outcome END AS stop_outcome,
    CASE WHEN is_arrested IN ('', 'NA', 'N/A', 'NaN', 'NULL', 'None') THEN NULL ELSE is_arrested END AS is_arrested,
    CASE WHEN stop_duration IN ('', 'NA', 'N/A', 'NaN', 'NULL', 'None') THEN NULL ELSE stop_duration END AS stop_duration,
    CASE WHEN drugs_related_stop IN ('', 'NA', 'N/A', 'NaN', 'NULL', 'None') THEN NULL ELSE drugs_related_stop END AS drugs_related_stop,
    CASE WHEN vehicle_number IN ('', 'NA', 'N/A', 'NaN', 'NULL', 'None') THEN NULL ELSE vehicle_number END AS vehicle_number,
    batch_file, batch_line, received_at
  FROM raw_stops
), t AS (
  SELECT country_name, received_at, CASE WHEN (regexp_full_match(stop_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND strftime(try_strptime(stop_date, '%Y-%m-%d'), '%Y-%m-%d') = stop_date) THEN CAST(try_strptime(stop_date, '%Y-%m-%d') AS DATE) END AS d, CASE WHEN (regexp_full_match(stop_time, '([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})') AND TRY_CAST(split_part(stop_time, ':', 1) AS INT) BETWEEN 0 AND 23 AND TRY_CAST(split_part(stop_time, ':', 2) AS INT) BETWEEN 0 AND 59 AND TRY_CAST(split_part(stop_time, ':', 3) AS INT) BETWEEN 0 AND 59) THEN lpad(CAST(CAST(split_part(stop_time, ':', 1) AS INT) AS VARCHAR), 2, '0') || ':' || lpad(CAST(CAST(split_part(stop_time, ':', 2) AS INT) AS VARCHAR), 2, '0') || ':' || lpad(CAST(CAST(split_part(stop_time, ':', 3) AS INT) AS VARCHAR), 2, '0') END AS tm FROM marked
), s AS (
  SELECT country_name,
         CAST(epoch(CAST(d AS TIMESTAMP)) AS BIGINT) + CAST(substr(tm, 1, 2) AS BIGINT) * 3600 AS hour_s,
         CAST(epoch(CAST(d AS TIMESTAMP)) AS BIGINT) + CAST(substr(tm, 1, 2) AS BIGINT) * 3600
           + CAST(substr(tm, 4, 2) AS BIGINT) * 60 + CAST(substr(tm, 7, 2) AS BIGINT) AS stop_s,
         CAST(epoch(received_at) AS BIGINT) AS got_s
  FROM t WHERE d IS NOT NULL AND tm IS NOT NULL
)
SELECT country_name, count(*) AS rows, quantile_cont(got_s - stop_s, 0.5) AS median_lag_seconds,
       CAST(count_if(got_s > hour_s + 3600 + 172800) AS BIGINT) AS late_rows,
       (CAST((2 * CAST(count_if(got_s > hour_s + 3600 + 172800) AS HUGEINT) * 10000 + (count(*))) // (2 * (count(*))) AS DOUBLE) / 100) AS late_percent
FROM s GROUP BY country_name
