WITH c AS (
  SELECT driver_gender, driver_age, search_conducted, stop_duration, drug_related_stop, count(*) AS stops FROM police_logs GROUP BY ALL
), o AS (
  SELECT driver_gender, driver_age, search_conducted, stop_duration, drug_related_stop, stop_outcome AS v, row_number() OVER (PARTITION BY driver_gender, driver_age, search_conducted, stop_duration, drug_related_stop ORDER BY count(*) DESC, stop_outcome) AS rk
  FROM police_logs WHERE stop_outcome IS NOT NULL GROUP BY driver_gender, driver_age, search_conducted, stop_duration, drug_related_stop, stop_outcome
), w AS (
  SELECT driver_gender, driver_age, search_conducted, stop_duration, drug_related_stop, violation AS v, row_number() OVER (PARTITION BY driver_gender, driver_age, search_conducted, stop_duration, drug_related_stop ORDER BY count(*) DESC, violation) AS rk
  FROM police_logs WHERE violation IS NOT NULL GROUP BY driver_gender, driver_age, search_conducted, stop_duration, drug_related_stop, violation
)
SELECT c.driver_gender, c.driver_age, c.search_conducted, c.stop_duration, c.drug_related_stop, c.stops, o.v AS top_outcome, w.v AS top_violation
FROM c
LEFT JOIN (SELECT * FROM o WHERE rk = 1) o ON c.driver_gender IS NOT DISTINCT FROM o.driver_gender AND c.driver_age IS NOT DISTINCT FROM o.driver_age AND c.search_conducted IS NOT DISTINCT FROM o.search_conducted AND c.stop_duration IS NOT DISTINCT FROM o.stop_duration AND c.drug_related_stop IS NOT DISTINCT FROM o.drug_related_stop
LEFT JOIN (SELECT * FROM w WHERE rk = 1) w ON c.driver_gender IS NOT DISTINCT FROM w.driver_gender AND c.driver_age IS NOT DISTINCT FROM w.driver_age AND c.search_conducted IS NOT DISTINCT FROM w.search_conducted AND c.stop_duration IS NOT DISTINCT FROM w.stop_duration AND c.drug_related_stop IS NOT DISTINCT FROM w.drug_related_stop
