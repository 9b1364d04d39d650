-- Views per page and hour before the first click of 'spider_ops' in a later hour.
WITH timed AS (SELECT *, floor(ts_ms / 3600000.0)::bigint AS hour FROM click_log WHERE ts_ms IS NOT NULL),
     over_by AS (SELECT h.hour, min(m.seq) AS released_by_seq FROM (SELECT DISTINCT hour FROM timed) h
                 JOIN (SELECT hour, min(seq) AS seq FROM timed WHERE user_name = 'spider_ops' GROUP BY hour) m ON m.hour > h.hour
                 GROUP BY h.hour)
SELECT hour, string_split(url, '?')[1] AS page, count(*) AS views, released_by_seq
FROM timed JOIN over_by USING (hour) WHERE seq < released_by_seq GROUP BY ALL
