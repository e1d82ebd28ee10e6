-- Quality rows of the last seven days, newest first, repeats kept.
WITH q AS (
  SELECT * REPLACE (timezone('UTC', check_date) AS check_date, timezone('UTC', created_at) AS created_at)
  FROM quality
)
SELECT channel_id, check_date, total_readings, missing_readings, quality_score
FROM q WHERE check_date >= TIMESTAMP '2026-12-25 00:00:00'
ORDER BY check_date DESC, channel_id
