-- Visits of each user, split where more than 30 minutes pass; repeated deliveries count once.
WITH once AS (SELECT user_name, url, ts_ms, min(seq) AS seq FROM click_log
              WHERE user_name IS NOT NULL AND ts_ms IS NOT NULL GROUP BY ALL),
     paused AS (SELECT *, coalesce(ts_ms - lag(ts_ms) OVER w > 1800000, true) AS starts FROM once
                WINDOW w AS (PARTITION BY user_name ORDER BY ts_ms, seq)),
     numbered AS (SELECT *, sum(starts::int) OVER (PARTITION BY user_name ORDER BY ts_ms, seq) AS visit FROM paused)
SELECT user_name, min(ts_ms) AS start_ms, max(ts_ms) AS end_ms, count(*) AS clicks,
       list(url ORDER BY ts_ms, seq)[1] AS entry_url, list(url ORDER BY ts_ms, seq)[-1] AS exit_url
FROM numbered GROUP BY user_name, visit
