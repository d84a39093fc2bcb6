SELECT country_name, driver_gender, count(*) AS stops,
       (CAST((2 * CAST(count(*) AS HUGEINT) * 1000000 + (sum(count(*)) OVER (PARTITION BY country_name))) // (2 * (sum(count(*)) OVER (PARTITION BY country_name))) AS DOUBLE) / 10000) AS share_percent
FROM police_logs GROUP BY country_name, driver_gender
