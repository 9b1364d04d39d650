-- The rows are unchanged; only their placement differs.
SELECT seq, user_name, url, ts_ms, reader FROM click_log
