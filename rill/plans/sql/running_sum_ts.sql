-- Per user after each click: exact sum of ts_ms so far, url of the first click.
SELECT seq, user_name, first_value(url) OVER w AS url,
       CAST(sum(CAST(ts_ms AS HUGEINT)) OVER w AS DECIMAL(38,0)) AS sum_ts
FROM click_log WINDOW w AS (PARTITION BY user_name ORDER BY seq ROWS UNBOUNDED PRECEDING)
