-- The reading with the largest entry id of each channel.
WITH r AS (
  SELECT * REPLACE (timezone('UTC', created_at) AS created_at, timezone('UTC', imported_at) AS imported_at)
  FROM readings
)
SELECT r.* FROM r
WHERE entry_id = (SELECT MAX(entry_id) FROM readings x WHERE x.channel_id = r.channel_id)
