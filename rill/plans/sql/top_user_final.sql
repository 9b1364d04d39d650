-- The user with the most clicks; ties go to the later last click.
SELECT user_name, count(*) AS page_views
FROM click_log GROUP BY user_name ORDER BY count(*) DESC, max(seq) DESC LIMIT 1
