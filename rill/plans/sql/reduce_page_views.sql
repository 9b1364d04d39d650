-- Per user, after each click, that user's clicks so far.
SELECT seq, user_name,
       count(*) OVER (PARTITION BY user_name ORDER BY seq ROWS UNBOUNDED PRECEDING) AS page_views
FROM click_log
