-- Each stage is reached at the first click on its page after the time of reaching the stage before.
WITH known AS (SELECT user_name, string_split(url, '?')[1] AS page, ts_ms FROM click_log
               WHERE user_name IS NOT NULL AND url IS NOT NULL AND ts_ms IS NOT NULL),
     basket AS (SELECT user_name, min(ts_ms) AS t1 FROM known WHERE page = '/basket' GROUP BY ALL),
     checkout AS (SELECT user_name, t1, min(ts_ms) AS t2 FROM basket JOIN known USING (user_name)
                  WHERE page = '/checkout' AND ts_ms > t1 GROUP BY ALL),
     pay AS (SELECT user_name, t1, min(ts_ms) AS t3 FROM checkout JOIN known USING (user_name)
             WHERE page = '/checkout/pay' AND ts_ms > t2 GROUP BY ALL),
     days AS (SELECT user_name, floor(t1 / 86400000.0)::bigint AS day FROM basket)
SELECT day, 1 AS stage, '/basket' AS page, count(*) AS users FROM days GROUP BY day
UNION ALL
SELECT day, 2, '/checkout', count(checkout.user_name) FROM days LEFT JOIN checkout USING (user_name) GROUP BY day
UNION ALL
SELECT day, 3, '/checkout/pay', count(pay.user_name) FROM days LEFT JOIN pay USING (user_name) GROUP BY day
