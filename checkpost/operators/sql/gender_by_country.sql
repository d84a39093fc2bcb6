SELECT country_name, driver_gender, count(*) AS total_stops
FROM police_logs GROUP BY country_name, driver_gender
