WITH a AS (
  SELECT CASE WHEN regexp_full_match(trim((CASE WHEN driver_age IN ('', 'NA', 'N/A', 'NaN', 'NULL', 'None') THEN NULL ELSE driver_age END)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim((CASE WHEN driver_age IN ('', 'NA', 'N/A', 'NaN', 'NULL', 'None') THEN NULL ELSE driver_age END)) AS DOUBLE) END AS x FROM raw_stops
)
SELECT quantile_cont(x, 0.5) AS median_age, TRY_CAST(round(quantile_cont(x, 0.5)) AS INTEGER) AS fill_age,
       count(x) AS numeric_ages
FROM a
