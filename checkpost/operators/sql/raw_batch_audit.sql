WITH per_record AS (
  SELECT batch_file, received_at, stop_date, stop_time, country_name, driver_gender, driver_age, driver_race, violation_raw, violation, search_conducted, search_type, stop_outcome, is_arrested, stop_duration, drugs_related_stop, vehicle_number, count(*) AS n
  FROM raw_stops GROUP BY ALL
), marked AS (
  SELECT batch_file, received_at, n,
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
    CASE WHEN vehicle_number IN ('', 'NA', 'N/A', 'NaN', 'NULL', 'None') THEN NULL ELSE vehicle_number END AS vehicle_number
  FROM per_record
), r AS (
  SELECT batch_file, received_at, n, len(list_filter([
    CASE WHEN NOT (drugs_related_stop IS NULL OR lower(drugs_related_stop) IN ('true', 'false')) THEN 'drugs_related_stop' END,
    CASE WHEN driver_age IS NOT NULL AND (CASE WHEN regexp_full_match(trim(driver_age), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(driver_age) AS DOUBLE) END) IS NULL THEN 'driver_age' END,
    CASE WHEN NOT (is_arrested IS NULL OR lower(is_arrested) IN ('true', 'false')) THEN 'is_arrested' END,
    CASE WHEN NOT (search_conducted IS NULL OR lower(search_conducted) IN ('true', 'false')) THEN 'search_conducted' END,
    CASE WHEN stop_date IS NOT NULL AND NOT coalesce((regexp_full_match(stop_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND strftime(try_strptime(stop_date, '%Y-%m-%d'), '%Y-%m-%d') = stop_date), false) THEN 'stop_date' END,
    CASE WHEN stop_time IS NOT NULL AND NOT coalesce((regexp_full_match(stop_time, '([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})') AND TRY_CAST(split_part(stop_time, ':', 1) AS INT) BETWEEN 0 AND 23 AND TRY_CAST(split_part(stop_time, ':', 2) AS INT) BETWEEN 0 AND 59 AND TRY_CAST(split_part(stop_time, ':', 3) AS INT) BETWEEN 0 AND 59), false) THEN 'stop_time' END
  ], lambda x: x IS NOT NULL)) > 0 AS bad, CASE WHEN (regexp_full_match(stop_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND strftime(try_strptime(stop_date, '%Y-%m-%d'), '%Y-%m-%d') = stop_date) THEN CAST(try_strptime(stop_date, '%Y-%m-%d') AS DATE) END AS d FROM marked
)
SELECT batch_file, received_at, CAST(sum(n) AS BIGINT) AS rows, CAST(sum(n) - count(*) AS BIGINT) AS duplicate_rows,
       CAST(coalesce(sum(CASE WHEN bad THEN n END), 0) AS BIGINT) AS malformed_rows, min(d) AS first_stop_date, max(d) AS last_stop_date
FROM r GROUP BY batch_file, received_at
