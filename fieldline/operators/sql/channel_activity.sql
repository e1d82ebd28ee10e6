-- Age of the last entry, labelled fields and an activity status per channel.
WITH r AS (
  SELECT * REPLACE (timezone('UTC', created_at) AS created_at, timezone('UTC', imported_at) AS imported_at)
  FROM readings
),
last AS (
  SELECT channel_id, entry_id AS last_entry_id, created_at AS last_update FROM r
  WHERE entry_id = (SELECT MAX(entry_id) FROM readings x WHERE x.channel_id = r.channel_id)
),
act AS (
  SELECT c.channel_id, c.channel_name, substr(c.description, 1, 50) AS description_50, l.last_entry_id, l.last_update,
    (epoch_us(TIMESTAMP '2027-01-01 00:00:00') - epoch_us(l.last_update)) / 3.6e9 AS age_hours,
    CAST((c.field1_name IS NOT NULL AND c.field1_name <> '')::INT + (c.field2_name IS NOT NULL AND c.field2_name <> '')::INT
      + (c.field3_name IS NOT NULL AND c.field3_name <> '')::INT + (c.field4_name IS NOT NULL AND c.field4_name <> '')::INT
      + (c.field5_name IS NOT NULL AND c.field5_name <> '')::INT + (c.field6_name IS NOT NULL AND c.field6_name <> '')::INT
      + (c.field7_name IS NOT NULL AND c.field7_name <> '')::INT + (c.field8_name IS NOT NULL AND c.field8_name <> '')::INT AS INTEGER) AS fields
  FROM channels c LEFT JOIN last l ON l.channel_id = c.channel_id
),
v AS (
  SELECT *, CASE WHEN last_update IS NULL THEN 'NOT_ACCESSIBLE' WHEN age_hours < 168 THEN 'ACTIVE' ELSE 'INACTIVE' END AS activity
  FROM act
)
SELECT * FROM v
