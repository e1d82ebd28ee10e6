-- Reading count, first and last reading, span and days with data per channel.
WITH r AS (
  SELECT * REPLACE (timezone('UTC', created_at) AS created_at, timezone('UTC', imported_at) AS imported_at)
  FROM readings
),
summ AS (
  SELECT c.channel_id, c.channel_name, c.description, c.is_active, COUNT(r.entry_id) AS total_readings,
    MIN(r.created_at) AS first_reading, MAX(r.created_at) AS last_reading,
    date_diff('hour', MIN(r.created_at), MAX(r.created_at)) AS data_span_hours,
    COUNT(DISTINCT CAST(r.created_at AS DATE)) AS days_with_data
  FROM channels c LEFT JOIN r ON r.channel_id = c.channel_id
  GROUP BY c.channel_id, c.channel_name, c.description, c.is_active
)
SELECT * FROM summ
