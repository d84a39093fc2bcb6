SELECT vehicle_number, count(*) AS total_searches
FROM police_logs
WHERE search_conducted
GROUP BY vehicle_number
ORDER BY total_searches DESC, vehicle_number ASC NULLS FIRST
LIMIT 10
