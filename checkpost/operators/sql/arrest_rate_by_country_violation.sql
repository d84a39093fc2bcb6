SELECT country_name, violation, (CAST((2 * CAST(count_if(coalesce(is_arrested, false)) AS HUGEINT) * 1000000 + (count(*))) // (2 * (count(*))) AS DOUBLE) / 10000) AS arrest_rate
FROM police_logs GROUP BY country_name, violation
