SELECT CASE WHEN TRY_CAST(substr(stop_time, 1, 2) AS BIGINT) BETWEEN 20 AND 23 OR TRY_CAST(substr(stop_time, 1, 2) AS BIGINT) BETWEEN 0 AND 4 THEN 'Night' ELSE 'Day' END AS period,
       (CAST((2 * CAST(count_if(coalesce(is_arrested, false)) AS HUGEINT) * 1000000 + (count(*))) // (2 * (count(*))) AS DOUBLE) / 10000) AS arrest_rate
FROM police_logs GROUP BY 1
