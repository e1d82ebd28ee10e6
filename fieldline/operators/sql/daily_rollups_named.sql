-- Stored daily statistics of fields 1-2 of active channels, with names.
WITH ru AS (
  SELECT * REPLACE (timezone('UTC', period_start) AS period_start, timezone('UTC', period_end) AS period_end,
                    timezone('UTC', created_at) AS created_at)
  FROM rollups
)
SELECT ru.channel_id, c.channel_name, ru.period_start, ru.period_end, ru.field1_avg, ru.field1_min, ru.field1_max,
  ru.field2_avg, ru.field2_min, ru.field2_max, ru.reading_count
FROM ru JOIN channels c ON c.channel_id = ru.channel_id
WHERE ru.aggregation_type = 'DAILY' AND c.is_active
