SELECT stop_outcome, count(*) AS stops, CAST(count_if(search_conducted) AS BIGINT) AS searches
FROM police_logs
GROUP BY stop_outcome
