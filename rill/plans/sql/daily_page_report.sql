-- Views and visitors per page and day; repeated deliveries count once.
WITH once AS (SELECT *, row_number() OVER (PARTITION BY user_name, url, ts_ms ORDER BY seq) AS nth FROM click_log)
SELECT floor(ts_ms / 86400000.0)::bigint AS day, string_split(url, '?')[1] AS page, count(*) AS views,
       count(DISTINCT user_name) AS visitors
FROM once WHERE ts_ms IS NULL OR nth = 1 GROUP BY ALL
