-- Readings and distinct field-1 values per channel and day, last 30 days.
WITH r AS (
  SELECT * REPLACE (timezone('UTC', created_at) AS created_at, timezone('UTC', imported_at) AS imported_at)
  FROM readings
)
SELECT channel_id, CAST(created_at AS DATE) AS reading_date, COUNT(*) AS readings,
  COUNT(DISTINCT field1) AS distinct_values
FROM r WHERE created_at >= TIMESTAMP '2026-12-02 00:00:00'
GROUP BY 1, 2
ORDER BY reading_date DESC, channel_id
