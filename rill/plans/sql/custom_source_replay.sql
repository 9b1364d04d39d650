-- Every click once, unchanged.
SELECT seq, user_name, url, ts_ms, reader FROM click_log
