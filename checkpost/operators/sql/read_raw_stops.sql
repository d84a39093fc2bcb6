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
