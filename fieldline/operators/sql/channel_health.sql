-- Five-way health of every active channel at 2027-01-01 00:00.
WITH r AS (
  SELECT * REPLACE (timezone('UTC', created_at) AS created_at, timezone('UTC', imported_at) AS imported_at)
  FROM readings
),
q AS (
  SELECT * REPLACE (timezone('UTC', check_date) AS check_date, timezone('UTC', created_at) AS created_at)
  FROM quality
),
recent AS (
  SELECT channel_id, MAX(created_at) AS last_reading,
    COUNT(*) FILTER (WHERE created_at >= TIMESTAMP '2026-12-31 00:00:00') AS readings_24h
  FROM r GROUP BY channel_id
),
score AS (
  SELECT channel_id,
    CAST(CAST(CAST(SUM(quality_score) * 1000000 AS HUGEINT) // COUNT(quality_score) AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(12,6)) AS quality_score
  FROM q WHERE check_date >= TIMESTAMP '2026-12-25 00:00:00' GROUP BY channel_id
),
h AS (
  SELECT c.channel_id, c.channel_name, x.last_reading,
    date_diff('minute', x.last_reading, TIMESTAMP '2027-01-01 00:00:00') AS minutes_since_update,
    x.readings_24h, s.quality_score,
    CASE
      WHEN date_diff('hour', x.last_reading, TIMESTAMP '2027-01-01 00:00:00') > 24 THEN 'STALE'
      WHEN x.readings_24h < 10 THEN 'LOW_VOLUME'
      WHEN s.quality_score < 50 THEN 'POOR_QUALITY'
      WHEN s.quality_score >= 80 THEN 'HEALTHY'
      ELSE 'FAIR'
    END AS health_status
  FROM channels c
  LEFT JOIN recent x ON x.channel_id = c.channel_id
  LEFT JOIN score s ON s.channel_id = c.channel_id
  WHERE c.is_active
)
SELECT * FROM h
