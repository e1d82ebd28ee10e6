-- Mean, peak and count of field 1 per channel, weekday (1 = Sunday) and hour.
WITH r AS (
  SELECT * REPLACE (timezone('UTC', created_at) AS created_at, timezone('UTC', imported_at) AS imported_at)
  FROM readings
)
SELECT channel_id, CAST(dayofweek(created_at) + 1 AS INTEGER) AS day_of_week, CAST(hour(created_at) AS INTEGER) AS hour_of_day,
  CAST(CAST(CAST(SUM(field1) * 1000000 AS HUGEINT) // COUNT(field1) AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(18,6)) AS avg_value, MAX(field1) AS peak_value, COUNT(field1) AS observations
FROM r WHERE created_at >= TIMESTAMP '2026-12-02 00:00:00' AND field1 IS NOT NULL
GROUP BY 1, 2, 3
ORDER BY day_of_week, hour_of_day, channel_id
