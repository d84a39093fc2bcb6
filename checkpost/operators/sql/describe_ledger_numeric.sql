SELECT 'driver_age' AS column_name, count(driver_age) AS count,
       CAST(sum(CAST(driver_age AS HUGEINT)) AS DOUBLE) / count(driver_age) AS mean,
       CASE WHEN count(driver_age) > 1 THEN sqrt(CAST(count(driver_age) * sum(CAST(driver_age AS HUGEINT) * driver_age) - sum(CAST(driver_age AS HUGEINT)) * sum(CAST(driver_age AS HUGEINT)) AS DOUBLE)
            / CAST(CAST(count(driver_age) AS HUGEINT) * (count(driver_age) - 1) AS DOUBLE)) END AS stddev,
       CAST(min(driver_age) AS DOUBLE) AS min,
       quantile_cont(driver_age, 0.25) AS q25, quantile_cont(driver_age, 0.5) AS q50, quantile_cont(driver_age, 0.75) AS q75,
       CAST(max(driver_age) AS DOUBLE) AS max
FROM police_logs
