-- Per user after each click: largest ts_ms so far, url of the first click.
SELECT seq, user_name, first_value(url) OVER w AS url, max(ts_ms) OVER w AS ts_ms
FROM click_log WINDOW w AS (PARTITION BY user_name ORDER BY seq ROWS UNBOUNDED PRECEDING)
