-- Per user: clicks and those behind the 5-second bounded watermark.
SELECT user_name, count(*) AS clicks, CAST(sum(CASE WHEN ts_ms <= m - 5001 THEN 1 ELSE 0 END) AS BIGINT) AS late_clicks
FROM (SELECT user_name, ts_ms,
             max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
      FROM click_log)
GROUP BY user_name
