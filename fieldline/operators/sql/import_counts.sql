-- Readings imported in the last 24 hours by import date.
WITH r AS (
  SELECT * REPLACE (timezone('UTC', created_at) AS created_at, timezone('UTC', imported_at) AS imported_at)
  FROM readings
)
SELECT CAST(imported_at AS DATE) AS import_date, COUNT(*) AS record_count
FROM r WHERE imported_at >= TIMESTAMP '2026-12-31 00:00:00'
GROUP BY 1 ORDER BY 1 DESC
