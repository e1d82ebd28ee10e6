-- Hourly field-1 averages of 4711 and the two channels with the most hourly
-- rows of the last day, side by side.
WITH ru AS (
  SELECT * REPLACE (timezone('UTC', period_start) AS period_start, timezone('UTC', period_end) AS period_end,
                    timezone('UTC', created_at) AS created_at)
  FROM rollups
),
a AS (SELECT * FROM ru WHERE aggregation_type = 'HOURLY' AND period_start >= TIMESTAMP '2026-12-31 00:00:00'),
ids AS (
  SELECT 4711 AS channel_id, 1 AS slot
  UNION ALL
  SELECT channel_id, CAST(1 + row_number() OVER (ORDER BY n DESC, channel_id) AS INTEGER) FROM (
    SELECT channel_id, COUNT(*) AS n FROM a WHERE channel_id <> 4711 GROUP BY 1 ORDER BY n DESC, channel_id LIMIT 2
  )
),
s AS (SELECT a.*, ids.slot FROM a LEFT JOIN ids USING (channel_id))
SELECT period_start,
  MAX(CASE WHEN slot = 1 THEN field1_avg END) AS c1_field1_avg,
  MAX(CASE WHEN slot = 2 THEN field1_avg END) AS c2_field1_avg,
  MAX(CASE WHEN slot = 3 THEN field1_avg END) AS c3_field1_avg
FROM s GROUP BY period_start
ORDER BY period_start DESC
