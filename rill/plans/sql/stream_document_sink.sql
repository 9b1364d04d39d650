-- One document per click with a user: {"<user>": <url>}.
SELECT 'clicks' AS index_name, CAST(seq AS VARCHAR) AS doc_id, CAST(json_object(user_name, url) AS VARCHAR) AS body
FROM click_log WHERE user_name IS NOT NULL
