-- Per user, the click with the largest non-null ts_ms, smallest seq on ties.
SELECT user_name,
       CASE WHEN ts_ms IS NULL THEN NULL ELSE seq END AS seq,
       CASE WHEN ts_ms IS NULL THEN NULL ELSE url END AS url, ts_ms
FROM (SELECT user_name, seq, url, ts_ms,
             row_number() OVER (PARTITION BY user_name ORDER BY ts_ms DESC NULLS LAST, seq) AS rn
      FROM click_log)
WHERE rn = 1
