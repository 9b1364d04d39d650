-- Shard = zero-based rank by seq mod 4.
SELECT seq, user_name, url, ts_ms, reader,
       CAST((row_number() OVER (ORDER BY seq) - 1) % 4 AS INTEGER) AS shard
FROM click_log
