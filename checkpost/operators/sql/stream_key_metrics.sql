WITH marked_all AS (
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
), marked AS (
  SELECT DISTINCT ON (batch_file, batch_line) * FROM marked_all
  ORDER BY batch_file, batch_line, received_at, stop_date ASC NULLS FIRST, stop_time ASC NULLS FIRST, country_name ASC NULLS FIRST, driver_gender ASC NULLS FIRST, driver_age ASC NULLS FIRST, driver_race ASC NULLS FIRST, violation_raw ASC NULLS FIRST, violation ASC NULLS FIRST, search_conducted ASC NULLS FIRST, search_type ASC NULLS FIRST, stop_outcome ASC NULLS FIRST, is_arrested ASC NULLS FIRST, stop_duration ASC NULLS FIRST, drugs_related_stop ASC NULLS FIRST, vehicle_number ASC NULLS FIRST
)
SELECT count(*) AS total_stops,
       (CASE WHEN count((CASE WHEN stop_duration IS NULL THEN NULL ELSE coalesce(TRY_CAST(nullif(regexp_extract(ltrim(stop_duration), '^([0-9]+(\.[0-9]+)?)', 1), '') AS DECIMAL(38,10)), CAST(0 AS DECIMAL(38,10))) END)) > 0 THEN CAST((2 * CAST(sum((CASE WHEN stop_duration IS NULL THEN NULL ELSE coalesce(TRY_CAST(nullif(regexp_extract(ltrim(stop_duration), '^([0-9]+(\.[0-9]+)?)', 1), '') AS DECIMAL(38,10)), CAST(0 AS DECIMAL(38,10))) END)) * 10000000000 AS HUGEINT) * 100 + count((CASE WHEN stop_duration IS NULL THEN NULL ELSE coalesce(TRY_CAST(nullif(regexp_extract(ltrim(stop_duration), '^([0-9]+(\.[0-9]+)?)', 1), '') AS DECIMAL(38,10)), CAST(0 AS DECIMAL(38,10))) END)) * 10000000000) // (2 * count((CASE WHEN stop_duration IS NULL THEN NULL ELSE coalesce(TRY_CAST(nullif(regexp_extract(ltrim(stop_duration), '^([0-9]+(\.[0-9]+)?)', 1), '') AS DECIMAL(38,10)), CAST(0 AS DECIMAL(38,10))) END)) * 10000000000) AS DOUBLE) / 100 END) AS avg_stop_duration,
       (CASE WHEN count(CASE WHEN regexp_full_match(trim(driver_age), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(driver_age) AS DOUBLE) END) > 0 THEN
          CAST((2 * CAST(sum(CAST(CASE WHEN regexp_full_match(trim(driver_age), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(driver_age) AS DOUBLE) END AS DECIMAL(38,10))) * 10000000000 AS HUGEINT) * 10 + count(CASE WHEN regexp_full_match(trim(driver_age), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(driver_age) AS DOUBLE) END) * 10000000000)
               // (2 * count(CASE WHEN regexp_full_match(trim(driver_age), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(driver_age) AS DOUBLE) END) * 10000000000) AS DOUBLE) / 10 END) AS avg_driver_age,
       CASE WHEN count(*) > 0 THEN (CAST((2 * CAST(count_if(coalesce(lower(is_arrested) = 'true', false)) AS HUGEINT) * 10000 + (count(*))) // (2 * (count(*))) AS DOUBLE) / 100) END AS arrest_rate
FROM marked
