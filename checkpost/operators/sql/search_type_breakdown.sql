WITH kinds AS (
  SELECT trim(unnest(string_split(search_type, ','))) AS search_kind, is_arrested, drug_related_stop
  FROM police_logs
  WHERE search_type IS NOT NULL AND search_type <> 'No_search'
)
SELECT search_kind, count(*) AS stops,
       CAST(count_if(coalesce(is_arrested, false)) AS BIGINT) AS arrests,
       CAST(count_if(coalesce(drug_related_stop, false)) AS BIGINT) AS drug_stops,
       (CAST((2 * CAST(count_if(coalesce(is_arrested, false)) AS HUGEINT) * 1000000 + (count(*))) // (2 * (count(*))) AS DOUBLE) / 10000) AS arrest_rate
FROM kinds
WHERE search_kind <> ''
GROUP BY search_kind
