SELECT count(*) AS row_count, CAST(18 AS BIGINT) AS column_count FROM raw_stops
