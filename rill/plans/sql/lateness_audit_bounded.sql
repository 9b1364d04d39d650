-- Watermark before each click: largest earlier ts_ms - 5000 - 1.
SELECT seq, user_name, ts_ms, m - 5001 AS watermark_ms, coalesce(ts_ms <= m - 5001, false) AS is_late
FROM (SELECT seq, user_name, ts_ms,
             max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
      FROM click_log)
