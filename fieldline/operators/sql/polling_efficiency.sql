-- Per polled channel: calls, failures, duplicate rate, useful calls, freshness.
WITH l AS (SELECT DISTINCT * REPLACE (timezone('UTC', run_at) AS run_at) FROM run_log),
r AS (
  SELECT * REPLACE (timezone('UTC', created_at) AS created_at, timezone('UTC', imported_at) AS imported_at)
  FROM readings
),
p AS (
  SELECT channel_id, COUNT(*) AS calls, COUNT(*) FILTER (WHERE NOT succeeded) AS failed_calls,
    CAST(SUM(COALESCE(fetched, 0)) AS BIGINT) AS fetched, CAST(SUM(COALESCE(inserted, 0)) AS BIGINT) AS inserted,
    COUNT(*) FILTER (WHERE inserted > 0) AS useful
  FROM l GROUP BY channel_id
),
n AS (SELECT channel_id, MAX(created_at) AS newest FROM r GROUP BY channel_id)
SELECT p.channel_id, calls, failed_calls, fetched, inserted,
  CASE WHEN fetched <> 0 THEN (fetched - inserted) / fetched END AS duplicate_rate,
  useful / calls AS useful_call_rate,
  (epoch_us(TIMESTAMP '2027-01-01 00:00:00') - epoch_us(n.newest)) / 6e7 AS freshness_minutes,
  inserted > 0 AS updating
FROM p LEFT JOIN n USING (channel_id)
