-- Clicks in a row with the same URL, per user in order of arrival, and the longest such run so far.
WITH turned AS (SELECT seq, user_name, row_number() OVER w = 1 OR url IS DISTINCT FROM lag(url) OVER w AS turns
                FROM click_log WINDOW w AS (PARTITION BY user_name ORDER BY seq)),
     runs AS (SELECT *, sum(turns::int) OVER (PARTITION BY user_name ORDER BY seq) AS run FROM turned),
     counted AS (SELECT *, row_number() OVER (PARTITION BY user_name, run ORDER BY seq) AS streak FROM runs)
SELECT seq, user_name, streak, max(streak) OVER (PARTITION BY user_name ORDER BY seq) AS longest FROM counted
