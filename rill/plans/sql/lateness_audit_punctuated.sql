-- Watermark before each click: largest ts_ms - 1 over earlier clicks of user 'spider_ops'.
SELECT seq, user_name, ts_ms, m AS watermark_ms, coalesce(ts_ms <= m, false) AS is_late
FROM (SELECT seq, user_name, ts_ms,
             max(CASE WHEN user_name = 'spider_ops' THEN ts_ms - 1 END)
               OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
      FROM click_log)
