-- Per user: clicks, url of the lowest seq, min/max/exact sum of ts_ms.
SELECT user_name, count(*) AS clicks, (list(url ORDER BY seq))[1] AS first_url,
       min(ts_ms) AS min_ts, max(ts_ms) AS max_ts,
       CAST(sum(CAST(ts_ms AS HUGEINT)) AS DECIMAL(38,0)) AS sum_ts
FROM click_log GROUP BY user_name
