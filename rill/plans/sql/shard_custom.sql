-- Shard = ts_ms mod 2 taken non-negative; null goes to 0.
SELECT seq, user_name, url, ts_ms, reader,
       CAST(coalesce(((ts_ms % 2) + 2) % 2, 0) AS INTEGER) AS shard
FROM click_log
