-- Every click once per shard 0..3.
SELECT c.seq, c.user_name, c.url, c.ts_ms, c.reader, CAST(s.range AS INTEGER) AS shard
FROM click_log c CROSS JOIN range(4) s
