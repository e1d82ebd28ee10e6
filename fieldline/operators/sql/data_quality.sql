-- The quality check of 2026-12-31 for every channel, with or without readings.
WITH r AS (
  SELECT * REPLACE (timezone('UTC', created_at) AS created_at, timezone('UTC', imported_at) AS imported_at)
  FROM readings
),
days AS (SELECT TIMESTAMP '2026-12-31 00:00:00' AS check_date, DATE '2026-12-31' AS day),
counts AS (
  SELECT channel_id, CAST(created_at AS DATE) AS day, COUNT(*) AS total,
    COUNT(*) FILTER (WHERE field1 IS NULL AND field2 IS NULL AND field3 IS NULL AND field4 IS NULL) AS missing,
    COUNT(*) FILTER (WHERE field1 < 0 OR field2 < 0 OR field3 < 0 OR field4 < 0) AS negative
  FROM r GROUP BY 1, 2
),
checks AS (
  SELECT ch.channel_id, d.check_date, COALESCE(k.total, 0) AS t, COALESCE(k.missing, 0) AS m,
         COALESCE(k.negative, 0) AS o, 0 AS a
  FROM (SELECT DISTINCT channel_id FROM channels) ch
  CROSS JOIN days d
  LEFT JOIN counts k ON k.channel_id = ch.channel_id AND k.day = d.day
  
)
SELECT channel_id, check_date, t AS total_readings, m AS missing_readings, o AS out_of_range_readings,
  a AS anomalies_detected,
  CAST(CASE WHEN t = 0 THEN 0
       ELSE CAST((2 * greatest(10000 * t - 3000 * m - 4000 * o - 3000 * a, 0) + t) // (2 * t) AS DECIMAL(38,0)) * 0.01
       END AS DECIMAL(5,2)) AS quality_score,
  CAST(NULL AS VARCHAR) AS notes
FROM checks
