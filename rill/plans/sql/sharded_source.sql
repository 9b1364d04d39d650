-- Reader = zero-based rank by seq mod 2.
SELECT seq, user_name, url, ts_ms, reader,
       CAST((row_number() OVER (ORDER BY seq) - 1) % 2 AS INTEGER) AS source_shard
FROM click_log
