WITH entries AS (
  SELECT DISTINCT ON (request_id) * FROM stop_requests ORDER BY request_id
), latest AS (
  SELECT DISTINCT ON (request_id) * FROM request_outcomes ORDER BY request_id, recorded_at DESC
)
SELECT e.request_id, e.stop_date, e.stop_time, e.country_name,
  CASE e.driver_gender WHEN 'male' THEN 'M' WHEN 'female' THEN 'F' ELSE 'Unknown' END AS driver_gender,
  CAST(e.driver_age AS INTEGER) AS driver_age,
  COALESCE(l.violation, 'Other') AS violation,
  COALESCE(e.search_conducted = '1', false) AS search_conducted,
  CASE WHEN e.search_type = '' THEN 'No_search' ELSE e.search_type END AS search_type,
  l.stop_outcome,
  COALESCE(l.is_arrested, false) AS is_arrested,
  NULLIF(e.stop_duration, 'Any') AS stop_duration,
  COALESCE(e.drugs_related_stop = '1', false) AS drug_related_stop,
  e.vehicle_number, 'Unknown' AS driver_race
FROM entries e JOIN latest l USING (request_id)
WHERE (driver_gender IS NULL OR driver_gender IN ('male', 'female', 'Any'))
  AND (driver_age IS NULL OR driver_age BETWEEN 16 AND 100)
  AND (search_conducted IS NULL OR search_conducted IN ('0', '1', 'Any'))
  AND (drugs_related_stop IS NULL OR drugs_related_stop IN ('0', '1', 'Any'))
