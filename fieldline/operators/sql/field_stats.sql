-- Seven-day statistics of field 1 per channel that has a name.
WITH r AS (
  SELECT * REPLACE (timezone('UTC', created_at) AS created_at, timezone('UTC', imported_at) AS imported_at)
  FROM readings
)
SELECT r.channel_id, c.channel_name, CAST(CAST(CAST(SUM(r.field1) * 1000000 AS HUGEINT) // COUNT(r.field1) AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(18,6)) AS avg_value, MIN(r.field1) AS min_value,
  MAX(r.field1) AS max_value, CAST(round(stddev_samp(r.field1), 6) AS DECIMAL(18,6)) AS stddev_value, COUNT(r.field1) AS reading_count
FROM r JOIN channels c ON c.channel_id = r.channel_id
WHERE r.created_at >= TIMESTAMP '2026-12-25 00:00:00' AND r.field1 IS NOT NULL
GROUP BY r.channel_id, c.channel_name
