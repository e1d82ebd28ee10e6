-- Period statistics on the grid 2026-12-25 00:00:00 + k * 1 DAY while periods start
-- before 2027-01-01 00:00:00: a period table joined to readings by range, then grouped.
WITH r AS (
  SELECT * REPLACE (timezone('UTC', created_at) AS created_at, timezone('UTC', imported_at) AS imported_at)
  FROM readings
),
grid AS (
  SELECT p AS period_start, p + INTERVAL 1 DAY AS period_end
  FROM generate_series(TIMESTAMP '2026-12-25 00:00:00', TIMESTAMP '2027-01-01 00:00:00' - INTERVAL 1 MICROSECOND, INTERVAL 1 DAY) AS t(p)
)
SELECT
  r.channel_id,
  'DAILY' AS aggregation_type,
  g.period_start,
  g.period_end,
  CAST(CAST(CAST(SUM(r.field1) * 1000000 AS HUGEINT) // COUNT(r.field1) AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(18,6)) AS field1_avg,
  MIN(r.field1) AS field1_min,
  MAX(r.field1) AS field1_max,
  CAST(round(stddev_samp(r.field1), 6) AS DECIMAL(18,6)) AS field1_stddev,
  CAST(CAST(CAST(SUM(r.field2) * 1000000 AS HUGEINT) // COUNT(r.field2) AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(18,6)) AS field2_avg,
  MIN(r.field2) AS field2_min,
  MAX(r.field2) AS field2_max,
  CAST(round(stddev_samp(r.field2), 6) AS DECIMAL(18,6)) AS field2_stddev,
  CAST(CAST(CAST(SUM(r.field3) * 1000000 AS HUGEINT) // COUNT(r.field3) AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(18,6)) AS field3_avg,
  MIN(r.field3) AS field3_min,
  MAX(r.field3) AS field3_max,
  CAST(round(stddev_samp(r.field3), 6) AS DECIMAL(18,6)) AS field3_stddev,
  CAST(CAST(CAST(SUM(r.field4) * 1000000 AS HUGEINT) // COUNT(r.field4) AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(18,6)) AS field4_avg,
  MIN(r.field4) AS field4_min,
  MAX(r.field4) AS field4_max,
  CAST(round(stddev_samp(r.field4), 6) AS DECIMAL(18,6)) AS field4_stddev,
  COUNT(*) AS reading_count
FROM grid g
JOIN r ON r.created_at >= g.period_start AND r.created_at < g.period_end
GROUP BY r.channel_id, g.period_start, g.period_end
