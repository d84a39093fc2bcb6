SELECT vehicle_number, count(*) AS total_drug_stops
FROM police_logs
WHERE drug_related_stop
GROUP BY vehicle_number
ORDER BY total_drug_stops DESC, vehicle_number ASC NULLS FIRST
LIMIT 10
