-- The four alert rules evaluated at 2026-12-31 12:00.
WITH l AS (SELECT DISTINCT * REPLACE (timezone('UTC', run_at) AS run_at) FROM run_log),
q AS (
  SELECT * REPLACE (timezone('UTC', check_date) AS check_date, timezone('UTC', created_at) AS created_at)
  FROM quality
),
seen AS (SELECT * FROM l WHERE run_at <= TIMESTAMP '2026-12-31 12:00:00'),
ok AS (SELECT MAX(run_at) FILTER (WHERE succeeded) AS last_ok FROM seen),
day AS (
  SELECT COUNT(*) AS calls, COUNT(*) FILTER (WHERE NOT succeeded) AS failed
  FROM seen WHERE run_at > TIMESTAMP '2026-12-30 12:00:00'
),
qk AS (
  SELECT channel_id, quality_score,
    row_number() OVER (PARTITION BY channel_id ORDER BY check_date DESC, created_at DESC) AS k
  FROM q WHERE check_date <= TIMESTAMP '2026-12-31 12:00:00'
),
rk AS (
  SELECT channel_id, inserted, row_number() OVER (PARTITION BY channel_id ORDER BY run_at DESC) AS k FROM seen
)
SELECT 'RUN_FAILURE' AS rule, 'critical' AS severity, CAST(NULL AS BIGINT) AS channel_id,
  (epoch_us(TIMESTAMP '2026-12-31 12:00:00') - epoch_us(last_ok)) / 3.6e9 AS observed
FROM ok WHERE last_ok IS NULL OR last_ok <= TIMESTAMP '2026-12-31 10:00:00'
UNION ALL
SELECT 'HIGH_ERROR_RATE', 'warning', NULL, failed / calls FROM day WHERE calls > 0 AND failed / calls > 0.10
UNION ALL
SELECT 'QUALITY_DEGRADED', 'warning', channel_id, CAST(MAX(quality_score) FILTER (WHERE k = 1) AS DOUBLE)
FROM qk WHERE k <= 3 GROUP BY channel_id
HAVING COUNT(*) = 3 AND COUNT(*) FILTER (WHERE quality_score < 70) = 3
UNION ALL
SELECT 'NO_NEW_DATA', 'info', channel_id, 6.0
FROM rk WHERE k <= 6 GROUP BY channel_id
HAVING COUNT(*) = 6 AND COUNT(*) FILTER (WHERE COALESCE(inserted, 0) = 0) = 6
