-- The stored rollups after rebuilding calendar hourly, daily and Monday-week rollups of all history up to 2027-01-01.
-- Fresh statistics per grid period joined to the stored table with a full
-- outer join: matches take fresh values, new periods are inserted, stored
-- periods of a recomputed grid without readings keep a row with null
-- statistics and count 0, everything else is unchanged. created_at is the
-- write time of the merge and is not compared.
WITH r AS (
  SELECT * REPLACE (timezone('UTC', created_at) AS created_at) FROM readings
),
ru AS (
  SELECT * REPLACE (timezone('UTC', period_start) AS period_start, timezone('UTC', period_end) AS period_end,
                    timezone('UTC', created_at) AS created_at)
  FROM rollups
),
grids AS (
  SELECT 'HOURLY' AS grain, date_trunc('hour', MIN(timezone('UTC', created_at))) AS start_at, TIMESTAMP '2027-01-01 00:00:00' AS end_at, INTERVAL 1 HOUR AS width FROM readings
  UNION ALL
  SELECT 'DAILY', date_trunc('day', MIN(timezone('UTC', created_at))), TIMESTAMP '2027-01-01 00:00:00', INTERVAL 1 DAY FROM readings
  UNION ALL
  SELECT 'WEEKLY', date_trunc('week', MIN(timezone('UTC', created_at))), TIMESTAMP '2027-01-01 00:00:00', INTERVAL 7 DAY FROM readings
),
periods AS (
  SELECT g.grain, p AS period_start, p + g.width AS period_end
  FROM grids g, LATERAL (SELECT unnest(generate_series(g.start_at, g.end_at - INTERVAL 1 MICROSECOND, g.width)) AS p)
),
fresh AS (
  SELECT r.channel_id, p.grain AS aggregation_type, p.period_start, p.period_end,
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
  FROM periods p JOIN r ON r.created_at >= p.period_start AND r.created_at < p.period_end
  GROUP BY r.channel_id, p.grain, p.period_start, p.period_end
),
stored AS (
  SELECT ru.*, EXISTS (
    SELECT 1 FROM periods p WHERE p.grain = ru.aggregation_type AND p.period_start = ru.period_start
  ) AS on_grid
  FROM ru
)
SELECT
  COALESCE(f.channel_id, s.channel_id) AS channel_id,
  COALESCE(f.aggregation_type, s.aggregation_type) AS aggregation_type,
  COALESCE(f.period_start, s.period_start) AS period_start,
  COALESCE(f.period_end, s.period_end) AS period_end,
  CASE WHEN f.channel_id IS NOT NULL THEN f.field1_avg WHEN s.on_grid THEN NULL ELSE s.field1_avg END AS field1_avg,
  CASE WHEN f.channel_id IS NOT NULL THEN f.field1_min WHEN s.on_grid THEN NULL ELSE s.field1_min END AS field1_min,
  CASE WHEN f.channel_id IS NOT NULL THEN f.field1_max WHEN s.on_grid THEN NULL ELSE s.field1_max END AS field1_max,
  CASE WHEN f.channel_id IS NOT NULL THEN f.field1_stddev WHEN s.on_grid THEN NULL ELSE s.field1_stddev END AS field1_stddev,
  CASE WHEN f.channel_id IS NOT NULL THEN f.field2_avg WHEN s.on_grid THEN NULL ELSE s.field2_avg END AS field2_avg,
  CASE WHEN f.channel_id IS NOT NULL THEN f.field2_min WHEN s.on_grid THEN NULL ELSE s.field2_min END AS field2_min,
  CASE WHEN f.channel_id IS NOT NULL THEN f.field2_max WHEN s.on_grid THEN NULL ELSE s.field2_max END AS field2_max,
  CASE WHEN f.channel_id IS NOT NULL THEN f.field2_stddev WHEN s.on_grid THEN NULL ELSE s.field2_stddev END AS field2_stddev,
  CASE WHEN f.channel_id IS NOT NULL THEN f.field3_avg WHEN s.on_grid THEN NULL ELSE s.field3_avg END AS field3_avg,
  CASE WHEN f.channel_id IS NOT NULL THEN f.field3_min WHEN s.on_grid THEN NULL ELSE s.field3_min END AS field3_min,
  CASE WHEN f.channel_id IS NOT NULL THEN f.field3_max WHEN s.on_grid THEN NULL ELSE s.field3_max END AS field3_max,
  CASE WHEN f.channel_id IS NOT NULL THEN f.field3_stddev WHEN s.on_grid THEN NULL ELSE s.field3_stddev END AS field3_stddev,
  CASE WHEN f.channel_id IS NOT NULL THEN f.field4_avg WHEN s.on_grid THEN NULL ELSE s.field4_avg END AS field4_avg,
  CASE WHEN f.channel_id IS NOT NULL THEN f.field4_min WHEN s.on_grid THEN NULL ELSE s.field4_min END AS field4_min,
  CASE WHEN f.channel_id IS NOT NULL THEN f.field4_max WHEN s.on_grid THEN NULL ELSE s.field4_max END AS field4_max,
  CASE WHEN f.channel_id IS NOT NULL THEN f.field4_stddev WHEN s.on_grid THEN NULL ELSE s.field4_stddev END AS field4_stddev,
  CASE WHEN f.channel_id IS NOT NULL THEN f.reading_count WHEN s.on_grid THEN 0 ELSE s.reading_count END AS reading_count,
  CASE WHEN f.channel_id IS NOT NULL OR s.on_grid THEN NULL ELSE s.created_at END AS created_at
FROM stored s
FULL OUTER JOIN fresh f
  ON f.channel_id = s.channel_id AND f.aggregation_type = s.aggregation_type AND f.period_start = s.period_start
