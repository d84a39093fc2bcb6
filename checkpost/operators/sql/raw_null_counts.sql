SELECT 'stop_date' AS column_name, CAST(count_if((stop_date IS NULL OR stop_date IN ('', 'NA', 'N/A', 'NaN', 'NULL', 'None'))) AS BIGINT) AS null_count FROM raw_stops
UNION ALL
SELECT 'stop_time' AS column_name, CAST(count_if((stop_time IS NULL OR stop_time IN ('', 'NA', 'N/A', 'NaN', 'NULL', 'None'))) AS BIGINT) AS null_count FROM raw_stops
UNION ALL
SELECT 'country_name' AS column_name, CAST(count_if((country_name IS NULL OR country_name IN ('', 'NA', 'N/A', 'NaN', 'NULL', 'None'))) AS BIGINT) AS null_count FROM raw_stops
UNION ALL
SELECT 'driver_gender' AS column_name, CAST(count_if((driver_gender IS NULL OR driver_gender IN ('', 'NA', 'N/A', 'NaN', 'NULL', 'None'))) AS BIGINT) AS null_count FROM raw_stops
UNION ALL
SELECT 'driver_age' AS column_name, CAST(count_if((driver_age IS NULL OR driver_age IN ('', 'NA', 'N/A', 'NaN', 'NULL', 'None'))) AS BIGINT) AS null_count FROM raw_stops
UNION ALL
SELECT 'driver_race' AS column_name, CAST(count_if((driver_race IS NULL OR driver_race IN ('', 'NA', 'N/A', 'NaN', 'NULL', 'None'))) AS BIGINT) AS null_count FROM raw_stops
UNION ALL
SELECT 'violation_raw' AS column_name, CAST(count_if((violation_raw IS NULL OR violation_raw IN ('', 'NA', 'N/A', 'NaN', 'NULL', 'None'))) AS BIGINT) AS null_count FROM raw_stops
UNION ALL
SELECT 'violation' AS column_name, CAST(count_if((violation IS NULL OR violation IN ('', 'NA', 'N/A', 'NaN', 'NULL', 'None'))) AS BIGINT) AS null_count FROM raw_stops
UNION ALL
SELECT 'search_conducted' AS column_name, CAST(count_if((search_conducted IS NULL OR search_conducted IN ('', 'NA', 'N/A', 'NaN', 'NULL', 'None'))) AS BIGINT) AS null_count FROM raw_stops
UNION ALL
SELECT 'search_type' AS column_name, CAST(count_if((search_type IS NULL OR search_type IN ('', 'NA', 'N/A', 'NaN', 'NULL', 'None'))) AS BIGINT) AS null_count FROM raw_stops
UNION ALL
SELECT 'stop_outcome' AS column_name, CAST(count_if((stop_outcome IS NULL OR stop_outcome IN ('', 'NA', 'N/A', 'NaN', 'NULL', 'None'))) AS BIGINT) AS null_count FROM raw_stops
UNION ALL
SELECT 'is_arrested' AS column_name, CAST(count_if((is_arrested IS NULL OR is_arrested IN ('', 'NA', 'N/A', 'NaN', 'NULL', 'None'))) AS BIGINT) AS null_count FROM raw_stops
UNION ALL
SELECT 'stop_duration' AS column_name, CAST(count_if((stop_duration IS NULL OR stop_duration IN ('', 'NA', 'N/A', 'NaN', 'NULL', 'None'))) AS BIGINT) AS null_count FROM raw_stops
UNION ALL
SELECT 'drugs_related_stop' AS column_name, CAST(count_if((drugs_related_stop IS NULL OR drugs_related_stop IN ('', 'NA', 'N/A', 'NaN', 'NULL', 'None'))) AS BIGINT) AS null_count FROM raw_stops
UNION ALL
SELECT 'vehicle_number' AS column_name, CAST(count_if((vehicle_number IS NULL OR vehicle_number IN ('', 'NA', 'N/A', 'NaN', 'NULL', 'None'))) AS BIGINT) AS null_count FROM raw_stops
UNION ALL
SELECT 'batch_file' AS column_name, CAST(count_if((batch_file IS NULL)) AS BIGINT) AS null_count FROM raw_stops
UNION ALL
SELECT 'batch_line' AS column_name, CAST(count_if((batch_line IS NULL)) AS BIGINT) AS null_count FROM raw_stops
UNION ALL
SELECT 'received_at' AS column_name, CAST(count_if((received_at IS NULL)) AS BIGINT) AS null_count FROM raw_stops
