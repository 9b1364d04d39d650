-- The first arrival of each user, URL and time; clicks without a time are all kept.
SELECT seq, user_name, url, ts_ms, reader
FROM (SELECT *, row_number() OVER (PARTITION BY user_name, url, ts_ms ORDER BY seq) AS nth FROM click_log)
WHERE ts_ms IS NULL OR nth = 1
