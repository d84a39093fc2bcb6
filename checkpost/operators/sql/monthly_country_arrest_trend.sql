SELECT country_name, CAST(year(stop_date) AS BIGINT) AS year, CAST(month(stop_date) AS BIGINT) AS month,
       count(*) AS stops, CAST(count_if(coalesce(is_arrested, false)) AS BIGINT) AS arrests, (CAST((2 * CAST(count_if(coalesce(is_arrested, false)) AS HUGEINT) * 10000 + (count(*))) // (2 * (count(*))) AS DOUBLE) / 100) AS arrest_rate
FROM police_logs GROUP BY 1, 2, 3
