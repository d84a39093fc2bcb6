SELECT (CASE WHEN count(driver_age) > 0 THEN sign(sum(CAST(driver_age AS HUGEINT))) * CAST((2 * abs(sum(CAST(driver_age AS HUGEINT))) * 10 + count(driver_age)) // (2 * count(driver_age)) AS DOUBLE) / 10 END) AS avg_driver_age FROM police_logs
