SELECT CASE WHEN driver_age < 25 THEN 'Under 25' WHEN driver_age BETWEEN 25 AND 40 THEN '25-40' WHEN driver_age BETWEEN 41 AND 60 THEN '41-60' ELSE '60+' END AS age_group, driver_gender, violation, count(*) AS total_violations
FROM police_logs WHERE driver_age IS NOT NULL AND driver_gender IS NOT NULL GROUP BY 1, 2, 3
