-- Watermark before each click: largest earlier ts_ms - 1.
SELECT seq, user_name, ts_ms, m - 1 AS watermark_ms, coalesce(ts_ms <= m - 1, false) AS is_late
FROM (SELECT seq, user_name, ts_ms,
             max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
      FROM click_log)
