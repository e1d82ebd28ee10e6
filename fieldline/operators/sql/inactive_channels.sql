-- Channels whose newest reading is over a day before 2027-01-01.
WITH r AS (
  SELECT * REPLACE (timezone('UTC', created_at) AS created_at, timezone('UTC', imported_at) AS imported_at)
  FROM readings
)
SELECT channel_id, MAX(created_at) AS last_update FROM r
GROUP BY channel_id HAVING MAX(created_at) < TIMESTAMP '2026-12-31 00:00:00'
