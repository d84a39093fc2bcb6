WITH dated AS (
  SELECT *, year(stop_date) AS y FROM police_logs WHERE stop_date IS NOT NULL
), asked AS (
  SELECT y, driver_gender AS g, driver_age AS a, search_conducted AS s, stop_duration AS d, drug_related_stop AS r,
    stop_outcome, violation, count(*) AS n
  FROM dated GROUP BY ALL
), keyed AS (
  SELECT DISTINCT y, g, a, s, d, r FROM asked
), matched AS (
  SELECT k.*, l.stop_outcome, l.violation FROM keyed k LEFT JOIN dated l ON l.y < k.y
    AND (k.g IS NULL OR l.driver_gender = k.g) AND (k.a IS NULL OR l.driver_age = k.a)
    AND (k.s IS NULL OR l.search_conducted = k.s) AND (k.d IS NULL OR l.stop_duration = k.d)
    AND (k.r IS NULL OR l.drug_related_stop = k.r)
), guesses AS (
  SELECT y, g, a, s, d, r, 'stop_outcome' AS target, stop_outcome AS value, count(*) AS c FROM matched GROUP BY ALL
  UNION ALL
  SELECT y, g, a, s, d, r, 'violation', violation, count(*) FROM matched GROUP BY ALL
), guess AS (
  SELECT DISTINCT ON (y, g, a, s, d, r, target) * FROM guesses
  ORDER BY y, g, a, s, d, r, target, value IS NULL, c DESC, value
), usual AS (
  SELECT DISTINCT ON (y, target) * FROM (
    SELECT t.y, 'stop_outcome' AS target, stop_outcome AS value, count(*) AS c
    FROM (SELECT DISTINCT y FROM dated) t JOIN dated l ON l.y < t.y WHERE stop_outcome IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT t.y, 'violation', violation, count(*)
    FROM (SELECT DISTINCT y FROM dated) t JOIN dated l ON l.y < t.y WHERE violation IS NOT NULL GROUP BY ALL
  ) ORDER BY y, target, c DESC, value
), actual AS (
  SELECT y, g, a, s, d, r, 'stop_outcome' AS target, 'Warning' AS fallback, stop_outcome AS value, n FROM asked
  UNION ALL
  SELECT y, g, a, s, d, r, 'violation', 'Speeding', violation, n FROM asked
), scored AS (
  SELECT t.y, t.target,
    CAST(COALESCE(sum(t.n) FILTER (t.value IS NOT NULL), 0) AS BIGINT) AS scored,
    CAST(COALESCE(sum(t.n) FILTER (t.value = COALESCE(p.value, t.fallback)), 0) AS BIGINT) AS correct,
    CAST(COALESCE(sum(t.n) FILTER (t.value = COALESCE(u.value, t.fallback)), 0) AS BIGINT) AS baseline_correct
  FROM actual t
  LEFT JOIN guess p ON p.target = t.target AND (p.y, p.g, p.a, p.s, p.d, p.r) IS NOT DISTINCT FROM (t.y, t.g, t.a, t.s, t.d, t.r)
  LEFT JOIN usual u ON u.target = t.target AND u.y = t.y
  GROUP BY ALL
)
SELECT y AS year, target, scored, correct, baseline_correct,
  CASE WHEN scored > 0 THEN CAST((correct * 20000 + scored) // (2 * scored) AS DOUBLE) / 100 END AS accuracy_percent,
  CASE WHEN scored > 0 THEN CAST((baseline_correct * 20000 + scored) // (2 * scored) AS DOUBLE) / 100 END AS baseline_percent
FROM scored
