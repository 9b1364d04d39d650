-- Successive clicks of a user at most 30 minutes apart, per pair of pages.
WITH once AS (SELECT user_name, url, ts_ms, min(seq) AS seq FROM click_log
              WHERE user_name IS NOT NULL AND ts_ms IS NOT NULL GROUP BY ALL),
     moved AS (SELECT user_name, string_split(url, '?')[1] AS to_page, lag(string_split(url, '?')[1]) OVER w AS from_page,
                      ts_ms::hugeint - lag(ts_ms) OVER w AS pause
               FROM once WINDOW w AS (PARTITION BY user_name ORDER BY ts_ms, seq))
SELECT from_page, to_page, count(*) AS moves, count(DISTINCT user_name) AS users
FROM moved WHERE pause <= 1800000 GROUP BY ALL
