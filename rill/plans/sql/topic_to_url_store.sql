-- The stored hash with each user's last-arriving URL of the valid click messages.
WITH f AS (SELECT *, string_split(try(decode(value)), ',') AS parts FROM topic_messages
           WHERE topic IN ('shop.clicks', 'shop.clicks.retry') AND value IS NOT NULL),
     g AS (SELECT *, trim(parts[1], ' ') AS u, trim(parts[2], ' ') AS l, trim(parts[3], ' ') AS t FROM f WHERE len(parts) = 3),
     last AS (SELECT u AS field, arg_max(l, {'m': msg_ts, 't': topic, 'p': partition, 'o': "offset"}) AS value
              FROM g WHERE u <> '' AND l <> '' AND regexp_full_match(t, '-?[0-9]+') AND TRY_CAST(t AS BIGINT) IS NOT NULL
              GROUP BY 1)
SELECT 'last_url' AS hash_key, coalesce(n.field, s.field) AS field, coalesce(n.value, s.value) AS value
FROM (SELECT * FROM url_store WHERE hash_key = 'last_url') s FULL JOIN last n ON n.field = s.field
