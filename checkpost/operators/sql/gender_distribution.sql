SELECT driver_gender, count(*) AS total,
       (CAST((2 * CAST(count(*) AS HUGEINT) * 1000000 + (sum(count(*)) OVER ())) // (2 * (sum(count(*)) OVER ())) AS DOUBLE) / 10000) AS share_percent
FROM police_logs GROUP BY driver_gender
