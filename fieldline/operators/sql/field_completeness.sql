-- Seven-day completeness of fields 1-2 per active channel; the time filter sits in ON.
WITH r AS (
  SELECT * REPLACE (timezone('UTC', created_at) AS created_at, timezone('UTC', imported_at) AS imported_at)
  FROM readings
),
comp AS (
  SELECT c.channel_id, c.channel_name, COUNT(r.entry_id) AS total_readings, COUNT(r.field1) AS valid_field1,
    COUNT(r.field2) AS valid_field2,
    CASE WHEN COUNT(r.entry_id) = 0 THEN 0.0 ELSE 100.0 * COUNT(r.field1) / COUNT(r.entry_id) END AS field1_completeness
  FROM channels c
  LEFT JOIN r ON r.channel_id = c.channel_id AND r.created_at >= TIMESTAMP '2026-12-25 00:00:00'
  WHERE c.is_active
  GROUP BY c.channel_id, c.channel_name
)
SELECT * FROM comp
