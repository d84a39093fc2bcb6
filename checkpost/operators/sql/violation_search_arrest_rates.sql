SELECT violation, (CAST((2 * CAST(count_if(coalesce(search_conducted, false)) AS HUGEINT) * 1000000 + (count(*))) // (2 * (count(*))) AS DOUBLE) / 10000) AS search_rate,
       (CAST((2 * CAST(count_if(coalesce(is_arrested, false)) AS HUGEINT) * 1000000 + (count(*))) // (2 * (count(*))) AS DOUBLE) / 10000) AS arrest_rate
FROM police_logs GROUP BY violation
ORDER BY search_rate DESC, arrest_rate DESC, violation ASC NULLS FIRST LIMIT 10
