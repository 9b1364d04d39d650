-- Total clicks per user.
SELECT user_name, count(*) AS page_views FROM click_log GROUP BY user_name
