-- Three text rows per click: user, url, ts_ms digits; null as 'null'.
SELECT seq, 0 AS pos, coalesce(user_name, 'null') AS value FROM click_log
UNION ALL SELECT seq, 1, coalesce(url, 'null') FROM click_log
UNION ALL SELECT seq, 2, coalesce(CAST(ts_ms AS VARCHAR), 'null') FROM click_log
