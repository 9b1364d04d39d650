-- Each click's seq and url.
SELECT seq, url FROM click_log
