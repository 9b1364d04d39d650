-- Per user after each click: the clicks with the largest and smallest time so far, earlier click on ties.
SELECT seq, user_name, l.s AS latest_seq, l.u AS latest_url, l.t AS latest_ts_ms,
       e.s AS earliest_seq, e.u AS earliest_url, e.t AS earliest_ts_ms
FROM (SELECT seq, user_name,
             max(CASE WHEN ts_ms IS NOT NULL THEN {'t': ts_ms, 'ns': -seq, 's': seq, 'u': url} END) OVER w AS l,
             min(CASE WHEN ts_ms IS NOT NULL THEN {'t': ts_ms, 's': seq, 'u': url} END) OVER w AS e
      FROM click_log WINDOW w AS (PARTITION BY user_name ORDER BY seq ROWS UNBOUNDED PRECEDING))
