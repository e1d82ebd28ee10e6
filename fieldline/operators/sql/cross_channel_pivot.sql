-- Daily field-1 averages of 4711 and the four active channels with the most
-- daily rollups, side by side, one row per period of any active channel.
WITH ru AS (
  SELECT * REPLACE (timezone('UTC', period_start) AS period_start, timezone('UTC', period_end) AS period_end,
                    timezone('UTC', created_at) AS created_at)
  FROM rollups
),
a AS (SELECT ru.*, c.channel_name FROM ru JOIN channels c USING (channel_id) WHERE ru.aggregation_type = 'DAILY' AND c.is_active),
ids AS (
  SELECT 4711 AS channel_id, 1 AS slot
  UNION ALL
  SELECT channel_id, CAST(1 + row_number() OVER (ORDER BY n DESC, channel_id) AS INTEGER) AS slot FROM (
    SELECT channel_id, COUNT(*) AS n FROM a WHERE channel_id <> 4711 GROUP BY 1 ORDER BY n DESC, channel_id LIMIT 4
  )
),
s AS (SELECT a.*, ids.slot FROM a LEFT JOIN ids USING (channel_id))
SELECT period_start, 'DAILY' AS aggregation_type,
  MAX(CASE WHEN slot = 1 THEN channel_name END) AS c1_name, MAX(CASE WHEN slot = 1 THEN field1_avg END) AS c1_field1_avg,
  MAX(CASE WHEN slot = 2 THEN channel_name END) AS c2_name, MAX(CASE WHEN slot = 2 THEN field1_avg END) AS c2_field1_avg,
  MAX(CASE WHEN slot = 3 THEN channel_name END) AS c3_name, MAX(CASE WHEN slot = 3 THEN field1_avg END) AS c3_field1_avg,
  MAX(CASE WHEN slot = 4 THEN channel_name END) AS c4_name, MAX(CASE WHEN slot = 4 THEN field1_avg END) AS c4_field1_avg,
  MAX(CASE WHEN slot = 5 THEN channel_name END) AS c5_name, MAX(CASE WHEN slot = 5 THEN field1_avg END) AS c5_field1_avg
FROM s GROUP BY period_start
