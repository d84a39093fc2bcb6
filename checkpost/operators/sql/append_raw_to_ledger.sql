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
    CASE WHEN vehicle_number IN ('', 'NA', 'N/A', 'NaN', 'NULL', 'None') THEN NULL ELSE vehicle_number END AS vehicle_number
  FROM raw_stops
), parsed AS (
  SELECT
    CASE WHEN (regexp_full_match(stop_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND strftime(try_strptime(stop_date, '%Y-%m-%d'), '%Y-%m-%d') = stop_date) THEN CAST(try_strptime(stop_date, '%Y-%m-%d') AS DATE) END AS stop_date,
    CASE WHEN (regexp_full_match(stop_time, '([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})') AND TRY_CAST(split_part(stop_time, ':', 1) AS INT) BETWEEN 0 AND 23 AND TRY_CAST(split_part(stop_time, ':', 2) AS INT) BETWEEN 0 AND 59 AND TRY_CAST(split_part(stop_time, ':', 3) AS INT) BETWEEN 0 AND 59) THEN lpad(CAST(CAST(split_part(stop_time, ':', 1) AS INT) AS VARCHAR), 2, '0') || ':' || lpad(CAST(CAST(split_part(stop_time, ':', 2) AS INT) AS VARCHAR), 2, '0') || ':' || lpad(CAST(CAST(split_part(stop_time, ':', 3) AS INT) AS VARCHAR), 2, '0') END AS stop_time,
    country_name,
    coalesce(driver_gender, 'Unknown') AS driver_gender,
    CASE WHEN regexp_full_match(trim(driver_age), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(driver_age) AS DOUBLE) END AS age_num,
    coalesce(driver_race, 'Unknown') AS driver_race,
    violation_raw,
    coalesce(violation, 'Other') AS violation,
    search_conducted,
    coalesce(search_type, 'No_search') AS search_type,
    stop_outcome, is_arrested, stop_duration, drugs_related_stop, vehicle_number
  FROM marked
), med AS (
  SELECT quantile_cont(age_num, 0.5) AS median_age FROM parsed
), aged AS (
  SELECT p.* EXCLUDE (age_num), TRY_CAST(round(coalesce(p.age_num, med.median_age)) AS INTEGER) AS driver_age
  FROM parsed p, med
), kept AS (
  SELECT DISTINCT stop_date, stop_time, country_name, driver_gender, driver_age, driver_race, violation_raw,
         violation, search_conducted, search_type, stop_outcome, is_arrested, stop_duration, drugs_related_stop,
         vehicle_number
  FROM aged
), cleaned AS (
  SELECT stop_date, stop_time, country_name, driver_gender, driver_age, violation,
         coalesce(lower(search_conducted) = 'true', false) AS search_conducted,
         search_type, stop_outcome,
         coalesce(lower(is_arrested) = 'true', false) AS is_arrested,
         stop_duration,
         coalesce(lower(drugs_related_stop) = 'true', false) AS drug_related_stop,
         vehicle_number, driver_race
  FROM kept
)
SELECT stop_date, stop_time, country_name, driver_gender, driver_age, violation, search_conducted, search_type, stop_outcome, is_arrested, stop_duration, drug_related_stop, vehicle_number, driver_race FROM police_logs
UNION ALL
SELECT stop_date, stop_time, country_name, driver_gender, driver_age, violation, search_conducted, search_type, stop_outcome, is_arrested, stop_duration, drug_related_stop, vehicle_number, driver_race FROM cleaned
