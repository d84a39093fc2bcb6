SELECT violation, (CASE WHEN count((CASE WHEN stop_duration IS NULL THEN NULL ELSE coalesce(TRY_CAST(nullif(regexp_extract(ltrim(stop_duration), '^([0-9]+(\.[0-9]+)?)', 1), '') AS DECIMAL(38,10)), CAST(0 AS DECIMAL(38,10))) END)) > 0 THEN CAST((2 * CAST(sum((CASE WHEN stop_duration IS NULL THEN NULL ELSE coalesce(TRY_CAST(nullif(regexp_extract(ltrim(stop_duration), '^([0-9]+(\.[0-9]+)?)', 1), '') AS DECIMAL(38,10)), CAST(0 AS DECIMAL(38,10))) END)) * 10000000000 AS HUGEINT) * 10000 + count((CASE WHEN stop_duration IS NULL THEN NULL ELSE coalesce(TRY_CAST(nullif(regexp_extract(ltrim(stop_duration), '^([0-9]+(\.[0-9]+)?)', 1), '') AS DECIMAL(38,10)), CAST(0 AS DECIMAL(38,10))) END)) * 10000000000) // (2 * count((CASE WHEN stop_duration IS NULL THEN NULL ELSE coalesce(TRY_CAST(nullif(regexp_extract(ltrim(stop_duration), '^([0-9]+(\.[0-9]+)?)', 1), '') AS DECIMAL(38,10)), CAST(0 AS DECIMAL(38,10))) END)) * 10000000000) AS DOUBLE) / 10000 END) AS avg_duration FROM police_logs GROUP BY violation
