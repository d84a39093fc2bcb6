SELECT country_name, count(*) AS total_stops, CAST(count_if(coalesce(search_conducted, false)) AS BIGINT) AS total_searches
FROM police_logs GROUP BY country_name ORDER BY total_searches DESC, country_name ASC NULLS FIRST LIMIT 1
