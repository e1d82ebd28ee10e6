-- Latest readings of the three active channels with the most readings.
WITH r AS (
  SELECT * REPLACE (timezone('UTC', created_at) AS created_at, timezone('UTC', imported_at) AS imported_at)
  FROM readings
),
c AS (
  SELECT * REPLACE (timezone('UTC', created_at) AS created_at, timezone('UTC', updated_at) AS updated_at)
  FROM channels
),
top AS (
  SELECT r.channel_id FROM r JOIN c USING (channel_id) WHERE c.is_active
  GROUP BY r.channel_id ORDER BY COUNT(*) DESC, r.channel_id LIMIT 3
)
SELECT c.channel_id, c.channel_name, r.entry_id, r.field1 AS primary_metric, r.field2 AS secondary_metric, r.created_at,
  date_diff('minute', r.created_at, TIMESTAMP '2027-01-01 00:00:00') AS minutes_ago
FROM c
LEFT JOIN r ON r.channel_id = c.channel_id
  AND r.created_at = (SELECT MAX(x.created_at) FROM r x WHERE x.channel_id = c.channel_id)
WHERE c.is_active AND c.channel_id IN (SELECT channel_id FROM top)
