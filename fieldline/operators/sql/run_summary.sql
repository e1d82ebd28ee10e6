-- Per run: channels processed and failed, records inserted, distinct errors.
WITH l AS (SELECT DISTINCT * REPLACE (timezone('UTC', run_at) AS run_at) FROM run_log)
SELECT run_id, MIN(run_at) AS run_at, COUNT(DISTINCT channel_id) AS channels_processed,
  COUNT(DISTINCT channel_id) FILTER (WHERE NOT succeeded) AS channels_failed,
  CAST(COALESCE(SUM(COALESCE(inserted, 0)), 0) AS BIGINT) AS records_inserted,
  list_sort(COALESCE(list(DISTINCT error) FILTER (WHERE error IS NOT NULL), [])) AS errors
FROM l GROUP BY run_id
