WITH named AS (
  SELECT vehicle_number, stop_date, stop_outcome FROM police_logs
  WHERE stop_date IS NOT NULL AND vehicle_number <> 'UNREGISTERED'
), starts AS (
  SELECT *, EXISTS (
    SELECT 1 FROM named b WHERE b.vehicle_number = a.vehicle_number
    AND b.stop_date - a.stop_date BETWEEN 1 AND 365) AS again
  FROM named a WHERE (SELECT max(stop_date) FROM police_logs) - stop_date >= 365
)
SELECT stop_outcome, count(*) AS stops, count(*) FILTER (again) AS repeated_stops,
  CAST((count(*) FILTER (again) * 20000 + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS repeat_percent
FROM starts GROUP BY stop_outcome
