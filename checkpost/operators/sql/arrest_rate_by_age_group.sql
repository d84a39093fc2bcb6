SELECT CASE WHEN driver_age < 25 THEN 'Under 25' WHEN driver_age BETWEEN 25 AND 40 THEN '25-40' WHEN driver_age BETWEEN 41 AND 60 THEN '41-60' ELSE '60+' END AS age_group, (CAST((2 * CAST(count_if(coalesce(is_arrested, false)) AS HUGEINT) * 1000000 + (count(*))) // (2 * (count(*))) AS DOUBLE) / 10000) AS arrest_rate
FROM police_logs GROUP BY 1 ORDER BY arrest_rate DESC
