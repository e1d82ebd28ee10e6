-- The newest import, its age in minutes and a status.
WITH r AS (
  SELECT * REPLACE (timezone('UTC', created_at) AS created_at, timezone('UTC', imported_at) AS imported_at)
  FROM readings
),
m AS (SELECT MAX(imported_at) AS last_import FROM r)
SELECT last_import, (epoch_us(TIMESTAMP '2027-01-01 00:00:00') - epoch_us(last_import)) / 6e7 AS age_minutes,
  CASE WHEN last_import IS NULL THEN 'NO_DATA'
       WHEN (epoch_us(TIMESTAMP '2027-01-01 00:00:00') - epoch_us(last_import)) / 6e7 > 120 THEN 'WARNING'
       ELSE 'OK' END AS status
FROM m
