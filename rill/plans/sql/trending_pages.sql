-- The ten most viewed pages of each hour that ends at a multiple of five minutes.
WITH ends AS (SELECT string_split(url, '?')[1] AS page, unnest(range(1, 13)) + floor(ts_ms / 300000.0)::bigint AS slot
              FROM click_log WHERE url IS NOT NULL AND ts_ms IS NOT NULL),
     counted AS (SELECT slot * 300 AS end_s, page, count(*) AS views FROM ends GROUP BY ALL)
SELECT end_s, row_number() OVER (PARTITION BY end_s ORDER BY views DESC, page) AS rank, page, views
FROM counted QUALIFY rank <= 10
