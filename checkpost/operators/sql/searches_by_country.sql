SELECT country_name, count(*) AS total_searches
FROM police_logs
WHERE search_conducted
GROUP BY country_name
ORDER BY total_searches DESC, country_name ASC NULLS FIRST
LIMIT 10
