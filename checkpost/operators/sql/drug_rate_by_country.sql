SELECT country_name, count(*) AS total_stops, CAST(count_if(coalesce(drug_related_stop, false)) AS BIGINT) AS drug_stops,
       (CAST((2 * CAST(count_if(coalesce(drug_related_stop, false)) AS HUGEINT) * 1000000 + (count(*))) // (2 * (count(*))) AS DOUBLE) / 10000) AS drug_rate
FROM police_logs GROUP BY country_name
