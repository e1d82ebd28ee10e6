-- Gaps between consecutive readings of each channel, by time then entry id.
WITH r AS (
  SELECT * REPLACE (timezone('UTC', created_at) AS created_at, timezone('UTC', imported_at) AS imported_at)
  FROM readings
),
g AS (
  SELECT channel_id, created_at,
    LAG(created_at) OVER (PARTITION BY channel_id ORDER BY created_at, entry_id) AS prev
  FROM r
),
x AS (SELECT channel_id, prev, epoch(created_at) - epoch(prev) AS gap FROM g WHERE prev IS NOT NULL),
span AS (SELECT channel_id, MIN(created_at) AS first, MAX(created_at) AS last FROM r GROUP BY 1)
SELECT x.channel_id, COUNT(*) AS gaps,
  (epoch_us(s.last) - epoch_us(s.first)) / 1e6 / COUNT(*) AS mean_gap_seconds,
  CAST(MIN(gap) AS BIGINT) AS min_gap_seconds, CAST(MAX(gap) AS BIGINT) AS max_gap_seconds,
  arg_min(prev, (-gap, prev)) AS max_gap_start
FROM x JOIN span s USING (channel_id)
GROUP BY x.channel_id, s.first, s.last
