-- Stored weekly field-1 statistics since 2026-12-01 with channel names.
WITH ru AS (
  SELECT * REPLACE (timezone('UTC', period_start) AS period_start, timezone('UTC', period_end) AS period_end,
                    timezone('UTC', created_at) AS created_at)
  FROM rollups
)
SELECT ru.channel_id, c.channel_name, ru.period_start, ru.aggregation_type, ru.field1_avg, ru.field1_min,
  ru.field1_max, ru.reading_count
FROM ru JOIN channels c ON c.channel_id = ru.channel_id
WHERE ru.aggregation_type = 'WEEKLY' AND ru.period_start >= TIMESTAMP '2026-12-01 00:00:00'
ORDER BY ru.period_start DESC, c.channel_name, ru.channel_id
