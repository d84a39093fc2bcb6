SELECT vehicle_number, count(*) AS stops, CAST(count_if(coalesce(search_conducted, false)) AS BIGINT) AS searches,
       CAST(count_if(coalesce(drug_related_stop, false)) AS BIGINT) AS drug_stops, CAST(count_if(coalesce(is_arrested, false)) AS BIGINT) AS arrests,
       min(stop_date) AS first_stop_date, max(stop_date) AS last_stop_date
FROM police_logs GROUP BY vehicle_number
