-- Clicks whose url is exactly '/basket'.
SELECT seq, user_name, url, ts_ms, reader FROM click_log WHERE url = '/basket'
