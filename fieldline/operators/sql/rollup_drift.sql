-- Stored rollup rows with the number of readings now inside their own
-- bounds: a range join of stored periods and readings.
WITH r AS (SELECT channel_id, entry_id, timezone('UTC', created_at) AS created_at FROM readings),
s AS (
  SELECT channel_id, aggregation_type, timezone('UTC', period_start) AS period_start,
         timezone('UTC', period_end) AS period_end, reading_count
  FROM rollups WHERE period_end > period_start
)
SELECT s.channel_id, s.aggregation_type, s.period_start, s.reading_count AS stored_count,
  COUNT(r.entry_id) AS current_count, COUNT(r.entry_id) <> s.reading_count AS stale
FROM s LEFT JOIN r ON r.channel_id = s.channel_id AND r.created_at >= s.period_start AND r.created_at < s.period_end
GROUP BY s.channel_id, s.aggregation_type, s.period_start, s.period_end, s.reading_count
