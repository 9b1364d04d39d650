-- Views per page and hour; late if the hour ended at or before the largest earlier time less 5,001 ms.
WITH seen AS (SELECT string_split(url, '?')[1] AS page, ts_ms, (floor(ts_ms / 3600000.0) * 3600000)::bigint AS hour_start_ms,
                     max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 5001 AS mark
              FROM click_log),
     judged AS (SELECT *, coalesce(hour_start_ms + 3599999 <= mark, false) AS late FROM seen WHERE ts_ms IS NOT NULL)
SELECT page, hour_start_ms, count(*) FILTER (NOT late) AS on_time_views, count(*) FILTER (late) AS late_views
FROM judged GROUP BY ALL
