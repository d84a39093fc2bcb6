SELECT CAST(1 AS BIGINT) AS position, 'stop_date' AS column_name, 'string' AS data_type, CAST(count_if(NOT (stop_date IS NULL OR stop_date IN ('', 'NA', 'N/A', 'NaN', 'NULL', 'None'))) AS BIGINT) AS non_null_count FROM raw_stops
UNION ALL
SELECT CAST(2 AS BIGINT) AS position, 'stop_time' AS column_name, 'string' AS data_type, CAST(count_if(NOT (stop_time IS NULL OR stop_time IN ('', 'NA', 'N/A', 'NaN', 'NULL', 'None'))) AS BIGINT) AS non_null_count FROM raw_stops
UNION ALL
SELECT CAST(3 AS BIGINT) AS position, 'country_name' AS column_name, 'string' AS data_type, CAST(count_if(NOT (country_name IS NULL OR country_name IN ('', 'NA', 'N/A', 'NaN', 'NULL', 'None'))) AS BIGINT) AS non_null_count FROM raw_stops
UNION ALL
SELECT CAST(4 AS BIGINT) AS position, 'driver_gender' AS column_name, 'string' AS data_type, CAST(count_if(NOT (driver_gender IS NULL OR driver_gender IN ('', 'NA', 'N/A', 'NaN', 'NULL', 'None'))) AS BIGINT) AS non_null_count FROM raw_stops
UNION ALL
SELECT CAST(5 AS BIGINT) AS position, 'driver_age' AS column_name, 'string' AS data_type, CAST(count_if(NOT (driver_age IS NULL OR driver_age IN ('', 'NA', 'N/A', 'NaN', 'NULL', 'None'))) AS BIGINT) AS non_null_count FROM raw_stops
UNION ALL
SELECT CAST(6 AS BIGINT) AS position, 'driver_race' AS column_name, 'string' AS data_type, CAST(count_if(NOT (driver_race IS NULL OR driver_race IN ('', 'NA', 'N/A', 'NaN', 'NULL', 'None'))) AS BIGINT) AS non_null_count FROM raw_stops
UNION ALL
SELECT CAST(7 AS BIGINT) AS position, 'violation_raw' AS column_name, 'string' AS data_type, CAST(count_if(NOT (violation_raw IS NULL OR violation_raw IN ('', 'NA', 'N/A', 'NaN', 'NULL', 'None'))) AS BIGINT) AS non_null_count FROM raw_stops
UNION ALL
SELECT CAST(8 AS BIGINT) AS position, 'violation' AS column_name, 'string' AS data_type, CAST(count_if(NOT (violation IS NULL OR violation IN ('', 'NA', 'N/A', 'NaN', 'NULL', 'None'))) AS BIGINT) AS non_null_count FROM raw_stops
UNION ALL
SELECT CAST(9 AS BIGINT) AS position, 'search_conducted' AS column_name, 'string' AS data_type, CAST(count_if(NOT (search_conducted IS NULL OR search_conducted IN ('', 'NA', 'N/A', 'NaN', 'NULL', 'None'))) AS BIGINT) AS non_null_count FROM raw_stops
UNION ALL
SELECT CAST(10 AS BIGINT) AS position, 'search_type' AS column_name, 'string' AS data_type, CAST(count_if(NOT (search_type IS NULL OR search_type IN ('', 'NA', 'N/A', 'NaN', 'NULL', 'None'))) AS BIGINT) AS non_null_count FROM raw_stops
UNION ALL
SELECT CAST(11 AS BIGINT) AS position, 'stop_outcome' AS column_name, 'string' AS data_type, CAST(count_if(NOT (stop_outcome IS NULL OR stop_outcome IN ('', 'NA', 'N/A', 'NaN', 'NULL', 'None'))) AS BIGINT) AS non_null_count FROM raw_stops
UNION ALL
SELECT CAST(12 AS BIGINT) AS position, 'is_arrested' AS column_name, 'string' AS data_type, CAST(count_if(NOT (is_arrested IS NULL OR is_arrested IN ('', 'NA', 'N/A', 'NaN', 'NULL', 'None'))) AS BIGINT) AS non_null_count FROM raw_stops
UNION ALL
SELECT CAST(13 AS BIGINT) AS position, 'stop_duration' AS column_name, 'string' AS data_type, CAST(count_if(NOT (stop_duration IS NULL OR stop_duration IN ('', 'NA', 'N/A', 'NaN', 'NULL', 'None'))) AS BIGINT) AS non_null_count FROM raw_stops
UNION ALL
SELECT CAST(14 AS BIGINT) AS position, 'drugs_related_stop' AS column_name, 'string' AS data_type, CAST(count_if(NOT (drugs_related_stop IS NULL OR drugs_related_stop IN ('', 'NA', 'N/A', 'NaN', 'NULL', 'None'))) AS BIGINT) AS non_null_count FROM raw_stops
UNION ALL
SELECT CAST(15 AS BIGINT) AS position, 'vehicle_number' AS column_name, 'string' AS data_type, CAST(count_if(NOT (vehicle_number IS NULL OR vehicle_number IN ('', 'NA', 'N/A', 'NaN', 'NULL', 'None'))) AS BIGINT) AS non_null_count FROM raw_stops
UNION ALL
SELECT CAST(16 AS BIGINT) AS position, 'batch_file' AS column_name, 'string' AS data_type, CAST(count_if(NOT (batch_file IS NULL)) AS BIGINT) AS non_null_count FROM raw_stops
UNION ALL
SELECT CAST(17 AS BIGINT) AS position, 'batch_line' AS column_name, 'bigint' AS data_type, CAST(count_if(NOT (batch_line IS NULL)) AS BIGINT) AS non_null_count FROM raw_stops
UNION ALL
SELECT CAST(18 AS BIGINT) AS position, 'received_at' AS column_name, 'timestamp' AS data_type, CAST(count_if(NOT (received_at IS NULL)) AS BIGINT) AS non_null_count FROM raw_stops
