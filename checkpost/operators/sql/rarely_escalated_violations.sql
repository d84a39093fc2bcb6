WITH s AS (
  SELECT violation, count(*) AS n, CAST(count_if(coalesce(search_conducted, false)) AS BIGINT) AS s, CAST(count_if(coalesce(is_arrested, false)) AS BIGINT) AS a
  FROM police_logs GROUP BY violation
)
SELECT violation, (CAST((2 * CAST(s AS HUGEINT) * 1000000 + (n)) // (2 * (n)) AS DOUBLE) / 10000) AS search_rate, (CAST((2 * CAST(a AS HUGEINT) * 1000000 + (n)) // (2 * (n)) AS DOUBLE) / 10000) AS arrest_rate
FROM s ORDER BY CAST(s + a AS DOUBLE) / n ASC, violation ASC NULLS FIRST LIMIT 5
