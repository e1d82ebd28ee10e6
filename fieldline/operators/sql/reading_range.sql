-- Readings of channel 4711 from 2026-12-24 to 2027-01-01, newest first.
WITH r AS (
  SELECT * REPLACE (timezone('UTC', created_at) AS created_at, timezone('UTC', imported_at) AS imported_at)
  FROM readings
)
SELECT * FROM r
WHERE channel_id = 4711 AND created_at >= TIMESTAMP '2026-12-24 00:00:00' AND created_at < TIMESTAMP '2027-01-01 00:00:00'
ORDER BY created_at DESC, entry_id DESC
