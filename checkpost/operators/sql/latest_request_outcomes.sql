WITH latest AS (
  SELECT DISTINCT ON (request_id) request_id, recorded_at, stop_outcome, violation, is_arrested
  FROM request_outcomes ORDER BY request_id, recorded_at DESC
)
SELECT * FROM latest
