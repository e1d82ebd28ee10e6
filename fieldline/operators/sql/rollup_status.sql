-- Latest stored period, last refresh and stored periods per channel and grain.
WITH ru AS (
  SELECT * REPLACE (timezone('UTC', period_start) AS period_start, timezone('UTC', period_end) AS period_end,
                    timezone('UTC', created_at) AS created_at)
  FROM rollups
)
SELECT channel_id, aggregation_type, MAX(period_start) AS latest_period, MAX(created_at) AS last_aggregated,
       COUNT(*) AS periods
FROM ru
GROUP BY channel_id, aggregation_type
