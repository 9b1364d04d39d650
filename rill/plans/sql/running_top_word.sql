-- After each token in (landed_at, path, line_no, pos) order, the word with the highest count so far.
WITH lines AS (SELECT path, line_no, line, landed_at FROM text_lines),
     t AS (SELECT path, line_no, landed_at, CAST(i - 1 AS INTEGER) AS pos, tok
           FROM (SELECT path, line_no, landed_at, unnest(a) AS tok, generate_subscripts(a, 1) AS i
                 FROM (SELECT path, line_no, landed_at,
                              CASE WHEN line = '' THEN ['']
                                   WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                                   ELSE string_split(rtrim(line, ' '), ' ') END AS a
                       FROM lines))),
     c AS (SELECT *, count(*) OVER (PARTITION BY tok ORDER BY landed_at, path, line_no, pos
                                    ROWS UNBOUNDED PRECEDING) AS n
           FROM t)
SELECT path, line_no, pos, b.w AS top_word, b.n AS top_n
FROM (SELECT path, line_no, pos,
             max({'n': n, 'l': landed_at, 'p': path, 'ln': line_no, 'ps': pos, 'w': tok})
               OVER (ORDER BY landed_at, path, line_no, pos ROWS UNBOUNDED PRECEDING) AS b
      FROM c)
