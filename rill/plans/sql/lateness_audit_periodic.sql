-- Watermark before each click: largest ts_ms of strictly earlier periods of 100000 seqs - 5001.
WITH p AS (SELECT seq // 100000 AS period, max(ts_ms) AS pm FROM click_log GROUP BY 1),
     e AS (SELECT period,
                  max(pm) OVER (ORDER BY period ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS em
           FROM p)
SELECT c.seq, c.user_name, c.ts_ms, e.em - 5001 AS watermark_ms,
       coalesce(c.ts_ms <= e.em - 5001, false) AS is_late
FROM click_log c JOIN e ON c.seq // 100000 = e.period
