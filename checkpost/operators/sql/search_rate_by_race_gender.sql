SELECT driver_gender, driver_race, (CAST((2 * CAST(count_if(coalesce(search_conducted, false)) AS HUGEINT) * 1000000 + (count(*))) // (2 * (count(*))) AS DOUBLE) / 10000) AS search_rate
FROM police_logs GROUP BY driver_gender, driver_race
ORDER BY search_rate DESC, driver_gender ASC NULLS FIRST, driver_race ASC NULLS FIRST LIMIT 5
