SELECT violation, (CAST((2 * CAST(count_if(coalesce(is_arrested, false)) AS HUGEINT) * 1000000 + (count(*))) // (2 * (count(*))) AS DOUBLE) / 10000) AS arrest_rate, count(*) AS total_stops
FROM police_logs GROUP BY violation ORDER BY arrest_rate DESC, violation ASC NULLS FIRST LIMIT 5
