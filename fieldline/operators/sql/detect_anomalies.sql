-- Field-1 readings more than 3 rounded standard deviations from the rounded
-- mean of their channel's last 30 days: statistics first, then the rows.
WITH r AS (
  SELECT * REPLACE (timezone('UTC', created_at) AS created_at, timezone('UTC', imported_at) AS imported_at)
  FROM readings
),
pop AS (
  SELECT channel_id, entry_id, created_at, field1 AS value
  FROM r
  WHERE created_at >= TIMESTAMP '2026-12-02 00:00:00' AND field1 IS NOT NULL
),
s AS (
  SELECT channel_id, CAST(CAST(CAST(SUM(value) * 1000000 AS HUGEINT) // COUNT(value) AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(18,6)) AS mean, CAST(round(stddev_samp(value), 6) AS DECIMAL(18,6)) AS stddev
  FROM pop GROUP BY channel_id
)
SELECT p.channel_id, p.entry_id, p.created_at, p.value, s.mean, s.stddev,
       CAST(abs(p.value - s.mean) AS DOUBLE) / CAST(NULLIF(s.stddev, 0) AS DOUBLE) AS z
FROM pop p JOIN s USING (channel_id)
WHERE abs(p.value - s.mean) > 3.0 * s.stddev
