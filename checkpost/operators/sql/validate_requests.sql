WITH v AS (
  SELECT DISTINCT ON (request_id) * FROM stop_requests ORDER BY request_id
), checked AS (
  SELECT *,
    (driver_gender IS NULL OR driver_gender IN ('male', 'female', 'Any'))
    AND (driver_age IS NULL OR driver_age BETWEEN 16 AND 100)
    AND (search_conducted IS NULL OR search_conducted IN ('0', '1', 'Any'))
    AND (drugs_related_stop IS NULL OR drugs_related_stop IN ('0', '1', 'Any')) AS ok
  FROM v
), keyed AS (
  SELECT request_id, ok AS is_valid,
    CASE WHEN ok THEN CASE driver_gender WHEN 'male' THEN 'M' WHEN 'female' THEN 'F' END END AS driver_gender,
    CASE WHEN ok THEN CAST(driver_age AS INTEGER) END AS driver_age,
    CASE WHEN ok THEN CASE search_conducted WHEN '1' THEN true WHEN '0' THEN false END END AS search_conducted,
    CASE WHEN ok THEN CASE drugs_related_stop WHEN '1' THEN true WHEN '0' THEN false END END AS drug_related_stop,
    CASE WHEN ok AND stop_duration <> 'Any' THEN stop_duration END AS stop_duration
  FROM checked
)
SELECT * FROM keyed
