-- Per user after each click: first url, min/max/exact sum of ts_ms, seqs of the extreme clicks.
SELECT seq, user_name,
       first_value(url) OVER w AS first_url,
       min(ts_ms) OVER w AS min_ts,
       max(ts_ms) OVER w AS max_ts,
       CAST(sum(CAST(ts_ms AS HUGEINT)) OVER w AS DECIMAL(38,0)) AS sum_ts,
       (max(CASE WHEN ts_ms IS NOT NULL THEN {'t': ts_ms, 'ns': -seq, 's': seq} END) OVER w).s AS max_by_seq,
       (min(CASE WHEN ts_ms IS NOT NULL THEN {'t': ts_ms, 's': seq} END) OVER w).s AS min_by_seq
FROM click_log
WINDOW w AS (PARTITION BY user_name ORDER BY seq ROWS UNBOUNDED PRECEDING)
