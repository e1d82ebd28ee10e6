-- Newest reading(s) of every active channel: a correlated MAX.
WITH r AS (
  SELECT * REPLACE (timezone('UTC', created_at) AS created_at, timezone('UTC', imported_at) AS imported_at)
  FROM readings
),
c AS (
  SELECT * REPLACE (timezone('UTC', created_at) AS created_at, timezone('UTC', updated_at) AS updated_at)
  FROM channels
)
SELECT c.channel_id, c.channel_name, c.description, r.entry_id, r.created_at, r.field1, r.field2, r.field3, r.field4,
  r.latitude, r.longitude, date_diff('minute', r.created_at, TIMESTAMP '2027-01-01 00:00:00') AS minutes_since_update
FROM c
LEFT JOIN r ON r.channel_id = c.channel_id
  AND r.created_at = (SELECT MAX(x.created_at) FROM r x WHERE x.channel_id = c.channel_id)
WHERE c.is_active
