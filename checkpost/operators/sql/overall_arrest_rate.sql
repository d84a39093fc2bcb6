SELECT CASE WHEN count(*) > 0 THEN (CAST((2 * CAST(count_if(coalesce(is_arrested, false)) AS HUGEINT) * 10000 + (count(*))) // (2 * (count(*))) AS DOUBLE) / 100) END AS arrest_rate FROM police_logs
