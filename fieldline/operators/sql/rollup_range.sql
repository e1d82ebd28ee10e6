-- Stored daily field-1 statistics since 2026-12-01, newest first.
WITH ru AS (
  SELECT * REPLACE (timezone('UTC', period_start) AS period_start, timezone('UTC', period_end) AS period_end,
                    timezone('UTC', created_at) AS created_at)
  FROM rollups
)
SELECT channel_id, period_start, field1_avg, field1_min, field1_max, field1_stddev, reading_count
FROM ru
WHERE aggregation_type = 'DAILY' AND period_start >= TIMESTAMP '2026-12-01 00:00:00'
ORDER BY period_start DESC, channel_id
