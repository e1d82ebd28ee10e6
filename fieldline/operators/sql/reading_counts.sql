-- Stored readings per channel.
SELECT channel_id, COUNT(*) AS records FROM readings GROUP BY channel_id
