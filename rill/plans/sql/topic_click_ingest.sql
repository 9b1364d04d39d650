-- Valid click messages: UTF-8, three comma fields, trimmed user and url non-empty, integral ts_ms.
WITH m AS (SELECT topic, partition, "offset", msg_ts,
                  CASE WHEN value IS NULL THEN NULL ELSE try(decode(value)) END AS t
           FROM topic_messages
           WHERE topic IN ('shop.clicks', 'shop.clicks.retry')),
     f AS (SELECT *, string_split(t, ',') AS parts FROM m WHERE t IS NOT NULL),
     g AS (SELECT topic, partition, "offset", msg_ts,
                  trim(parts[1], ' ') AS u, trim(parts[2], ' ') AS l, trim(parts[3], ' ') AS ts_text
           FROM f WHERE len(parts) = 3)
SELECT topic, partition, "offset", u AS user_name, l AS url, TRY_CAST(ts_text AS BIGINT) AS ts_ms, msg_ts
FROM g
WHERE u <> '' AND l <> '' AND regexp_full_match(ts_text, '-?[0-9]+') AND TRY_CAST(ts_text AS BIGINT) IS NOT NULL
