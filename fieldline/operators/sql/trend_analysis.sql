-- Daily field-1 statistics of the last 30 days with change, the mean of the
-- last seven observed days and a label.
WITH r AS (
  SELECT * REPLACE (timezone('UTC', created_at) AS created_at, timezone('UTC', imported_at) AS imported_at)
  FROM readings
),
d AS (
  SELECT channel_id, CAST(created_at AS DATE) AS reading_date, CAST(CAST(CAST(SUM(field1) * 1000000 AS HUGEINT) // COUNT(field1) AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(18,6)) AS avg_value,
         MIN(field1) AS min_value, MAX(field1) AS max_value, COUNT(field1) AS reading_count
  FROM r WHERE created_at >= TIMESTAMP '2026-12-02 00:00:00' AND field1 IS NOT NULL
  GROUP BY 1, 2
),
w AS (
  SELECT *, CAST(avg_value - LAG(avg_value) OVER (PARTITION BY channel_id ORDER BY reading_date) AS DECIMAL(18,6)) AS change,
    CAST(CAST(CAST(SUM(avg_value) OVER k * 1000000 AS HUGEINT) // COUNT(avg_value) OVER k AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(18,6)) AS moving_avg
  FROM d
  WINDOW k AS (PARTITION BY channel_id ORDER BY reading_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
)
SELECT channel_id, reading_date, avg_value, min_value, max_value, reading_count, change, moving_avg,
  CASE WHEN change > 0 THEN 'Increasing' WHEN change < 0 THEN 'Decreasing' ELSE 'Stable' END AS label
FROM w
