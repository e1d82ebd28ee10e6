-- Field-1 statistics per channel and UTC day since 2026-01-01, from raw readings.
WITH r AS (
  SELECT * REPLACE (timezone('UTC', created_at) AS created_at, timezone('UTC', imported_at) AS imported_at)
  FROM readings
)
SELECT channel_id, CAST(created_at AS DATE) AS reading_date,
  CAST(CAST(CAST(SUM(field1) * 1000000 AS HUGEINT) // COUNT(field1) AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(18,6)) AS avg_value, MIN(field1) AS min_value, MAX(field1) AS max_value,
  CAST(round(stddev_samp(field1), 6) AS DECIMAL(18,6)) AS stddev_value, COUNT(*) AS readings
FROM r
WHERE created_at >= TIMESTAMP '2026-01-01 00:00:00'
GROUP BY channel_id, CAST(created_at AS DATE)
