-- Valid click messages per trimmed user name.
WITH m AS (SELECT CASE WHEN value IS NULL THEN NULL ELSE try(decode(value)) END AS t
           FROM topic_messages WHERE topic IN ('shop.clicks', 'shop.clicks.retry')),
     g AS (SELECT trim(p[1], ' ') AS u, trim(p[2], ' ') AS l, trim(p[3], ' ') AS ts_text
           FROM (SELECT string_split(t, ',') AS p FROM m WHERE t IS NOT NULL) WHERE len(p) = 3)
SELECT u AS user_name, count(*) AS page_views FROM g
WHERE u <> '' AND l <> '' AND regexp_full_match(ts_text, '-?[0-9]+') AND TRY_CAST(ts_text AS BIGINT) IS NOT NULL
GROUP BY u
