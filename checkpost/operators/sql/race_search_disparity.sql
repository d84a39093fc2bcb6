WITH stops AS (
  SELECT driver_race, country_name, violation,
    CASE WHEN driver_age < 25 THEN 1 WHEN driver_age <= 40 THEN 2 WHEN driver_age <= 60 THEN 3 ELSE 4 END AS ages,
    COALESCE(CAST(left(stop_time, 2) AS INTEGER) NOT BETWEEN 5 AND 19, false) AS night,
    COALESCE(search_conducted, false) AS searched,
    COALESCE(search_conducted AND drug_related_stop, false) AS found_drugs
  FROM police_logs
), expected AS (
  SELECT *, avg(CAST(searched AS INTEGER)) OVER (PARTITION BY country_name, violation, ages, night) AS usual FROM stops
)
SELECT driver_race, count(*) AS stops, count(*) FILTER (searched) AS searches, sum(usual) AS expected_searches,
  count(*) FILTER (searched) / NULLIF(sum(usual), 0) AS search_ratio,
  count(*) FILTER (found_drugs) AS drug_searches,
  100 * count(*) FILTER (found_drugs) / NULLIF(count(*) FILTER (searched), 0) AS hit_rate_percent
FROM expected GROUP BY driver_race
