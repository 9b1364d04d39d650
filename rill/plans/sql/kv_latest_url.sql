-- Per user, the url of its largest seq among clicks with non-null user and url.
SELECT 'clicks' AS hash_key, user_name AS field, arg_max(url, seq) AS value
FROM click_log WHERE user_name IS NOT NULL AND url IS NOT NULL GROUP BY user_name
