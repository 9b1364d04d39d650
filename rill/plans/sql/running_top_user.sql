-- After each click, the most active user so far: max of (count, seq) over all earlier rows.
SELECT seq, best.u AS user_name, best.n AS page_views
FROM (SELECT seq,
             max({'n': n, 's': seq, 'u': user_name})
               OVER (ORDER BY seq ROWS UNBOUNDED PRECEDING) AS best
      FROM (SELECT seq, user_name,
                   count(*) OVER (PARTITION BY user_name ORDER BY seq ROWS UNBOUNDED PRECEDING) AS n
            FROM click_log))
