SELECT country_name, driver_gender, (CASE WHEN count(driver_age) > 0 THEN sign(sum(CAST(driver_age AS HUGEINT))) * CAST((2 * abs(sum(CAST(driver_age AS HUGEINT))) * 10000 + count(driver_age)) // (2 * count(driver_age)) AS DOUBLE) / 10000 END) AS avg_age, count(*) AS total_stops
FROM police_logs GROUP BY country_name, driver_gender
