-- Readings of channel 4711 in the last 7 days paired with every reading of the
-- busiest other channel of that week within five minutes: an inequality join.
WITH r AS (
  SELECT * REPLACE (timezone('UTC', created_at) AS created_at, timezone('UTC', imported_at) AS imported_at)
  FROM readings
),
other AS (
  SELECT channel_id FROM r
  WHERE created_at >= TIMESTAMP '2026-12-25 00:00:00' AND channel_id <> 4711
  GROUP BY channel_id ORDER BY COUNT(*) DESC, channel_id LIMIT 1
)
SELECT a.entry_id AS left_entry_id, b.entry_id AS right_entry_id, a.created_at, b.created_at AS right_created_at,
  a.field1 AS left_field1, a.field2 AS left_field2, b.field1 AS right_field1,
  CASE WHEN a.field1 < 32 THEN 'Freezing' WHEN a.field1 < 50 THEN 'Cold' ELSE 'Normal' END AS condition
FROM r a
JOIN r b ON b.created_at BETWEEN a.created_at - INTERVAL 5 MINUTE AND a.created_at + INTERVAL 5 MINUTE
WHERE a.channel_id = 4711 AND a.created_at >= TIMESTAMP '2026-12-25 00:00:00'
  AND b.channel_id = (SELECT channel_id FROM other)
ORDER BY a.created_at DESC, left_entry_id, right_entry_id
