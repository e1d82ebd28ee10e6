-- Field 1 of the 100 latest entries of every channel.
WITH r AS (
  SELECT * REPLACE (timezone('UTC', created_at) AS created_at, timezone('UTC', imported_at) AS imported_at)
  FROM readings
),
k AS (SELECT *, CAST(row_number() OVER (PARTITION BY channel_id ORDER BY entry_id DESC) AS INTEGER) AS rank FROM r)
SELECT channel_id, entry_id, created_at, field1 AS value, rank FROM k WHERE rank <= 100
