-- Readings and mean field 1 per channel and hour of day, last 7 days.
WITH r AS (
  SELECT * REPLACE (timezone('UTC', created_at) AS created_at, timezone('UTC', imported_at) AS imported_at)
  FROM readings
)
SELECT channel_id, CAST(hour(created_at) AS INTEGER) AS hour_of_day, COUNT(*) AS readings, CAST(CAST(CAST(SUM(field1) * 1000000 AS HUGEINT) // COUNT(field1) AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(18,6)) AS avg_value
FROM r WHERE created_at >= TIMESTAMP '2026-12-25 00:00:00'
GROUP BY 1, 2
