-- Per user after each click: the click with the largest ts_ms so far, earlier click on ties.
SELECT seq, user_name, b.s AS best_seq, b.u AS best_url, b.t AS best_ts_ms
FROM (SELECT seq, user_name,
             max(CASE WHEN ts_ms IS NOT NULL THEN {'t': ts_ms, 'ns': -seq, 's': seq, 'u': url} END)
               OVER (PARTITION BY user_name ORDER BY seq ROWS UNBOUNDED PRECEDING) AS b
      FROM click_log)
