SELECT violation, count(*) AS total_stops
FROM police_logs GROUP BY violation ORDER BY total_stops DESC, violation ASC NULLS FIRST LIMIT 10
