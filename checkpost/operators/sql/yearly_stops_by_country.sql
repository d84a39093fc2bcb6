SELECT country_name, CAST(year(stop_date) AS BIGINT) AS year, count(*) AS total_stops,
       CAST(count_if(coalesce(is_arrested, false)) AS BIGINT) AS total_arrests
FROM police_logs GROUP BY 1, 2
