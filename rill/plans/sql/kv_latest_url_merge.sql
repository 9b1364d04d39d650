-- The stored hash with every user's latest url upserted.
WITH u AS (SELECT user_name AS field, arg_max(url, seq) AS value
           FROM click_log WHERE user_name IS NOT NULL AND url IS NOT NULL GROUP BY user_name)
SELECT 'last_url' AS hash_key, field, value FROM url_store WHERE field NOT IN (SELECT field FROM u)
UNION ALL
SELECT 'last_url', field, value FROM u
