WITH stats AS (
  SELECT violation,
         count(*) AS total_stops,
         CAST(count_if(coalesce(search_conducted, false)) AS BIGINT) AS total_searches,
         CAST(count_if(coalesce(is_arrested, false)) AS BIGINT) AS total_arrests,
         (CAST((2 * CAST(count_if(coalesce(search_conducted, false)) AS HUGEINT) * 10000 + (count(*))) // (2 * (count(*))) AS DOUBLE) / 100) AS search_rate_percent,
         (CAST((2 * CAST(count_if(coalesce(is_arrested, false)) AS HUGEINT) * 10000 + (count(*))) // (2 * (count(*))) AS DOUBLE) / 100) AS arrest_rate_percent
  FROM police_logs
  GROUP BY violation
)
SELECT violation, total_stops, total_searches, total_arrests, search_rate_percent, arrest_rate_percent,
       CAST(rank() OVER (ORDER BY search_rate_percent DESC) AS BIGINT) AS search_rank,
       CAST(rank() OVER (ORDER BY arrest_rate_percent DESC) AS BIGINT) AS arrest_rank
FROM stats
ORDER BY search_rate_percent DESC, arrest_rate_percent DESC, violation ASC NULLS FIRST
LIMIT 10
