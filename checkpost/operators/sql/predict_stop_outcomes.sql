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
), pairs AS (
  SELECT r.request_id, l.stop_outcome, l.violation
  FROM keyed r JOIN police_logs l
    ON (r.driver_gender IS NULL OR l.driver_gender = r.driver_gender)
   AND (r.driver_age IS NULL OR l.driver_age = r.driver_age)
   AND (r.search_conducted IS NULL OR l.search_conducted = r.search_conducted)
   AND (r.stop_duration IS NULL OR l.stop_duration = r.stop_duration)
   AND (r.drug_related_stop IS NULL OR l.drug_related_stop = r.drug_related_stop)
  WHERE r.is_valid
), sizes AS (
  SELECT request_id, count(*) AS n FROM pairs GROUP BY request_id
), o AS (
  SELECT request_id, stop_outcome AS v, row_number() OVER (PARTITION BY request_id ORDER BY count(*) DESC, stop_outcome) AS rk
  FROM pairs WHERE stop_outcome IS NOT NULL GROUP BY request_id, stop_outcome
), w AS (
  SELECT request_id, violation AS v, row_number() OVER (PARTITION BY request_id ORDER BY count(*) DESC, violation) AS rk
  FROM pairs WHERE violation IS NOT NULL GROUP BY request_id, violation
), predictions AS (
  SELECT k.request_id, CAST(coalesce(s.n, 0) AS BIGINT) AS matched_stops,
         coalesce(o.v, 'Warning') AS predicted_outcome, coalesce(w.v, 'Speeding') AS predicted_violation
  FROM keyed k
  LEFT JOIN sizes s ON s.request_id = k.request_id
  LEFT JOIN (SELECT * FROM o WHERE rk = 1) o ON o.request_id = k.request_id
  LEFT JOIN (SELECT * FROM w WHERE rk = 1) w ON w.request_id = k.request_id
  WHERE k.is_valid
)
SELECT * FROM predictions
