-- Every click once.
SELECT seq, user_name, url, ts_ms FROM click_log
