-- Every click with its position in arrival order, modulo four.
SELECT seq, user_name, url, ts_ms, reader, ((row_number() OVER (ORDER BY seq) - 1) % 4)::int AS shard FROM click_log
