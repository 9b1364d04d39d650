-- Per token of text_lines in (landed_at, path, line_no, pos) order, the count of equal tokens so far.
WITH lines AS (SELECT DISTINCT path, line_no, line, landed_at FROM text_lines),
     t AS (SELECT path, line_no, landed_at, CAST(i - 1 AS INTEGER) AS pos, tok
           FROM (SELECT path, line_no, landed_at, unnest(a) AS tok, generate_subscripts(a, 1) AS i
                 FROM (SELECT path, line_no, landed_at,
                              CASE WHEN line = '' THEN ['']
                                   WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                                   ELSE string_split(rtrim(line, ' '), ' ') END AS a
                       FROM lines)))
SELECT path, line_no, pos, tok AS word,
       count(*) OVER (PARTITION BY tok ORDER BY landed_at, path, line_no, pos ROWS UNBOUNDED PRECEDING) AS n
FROM t
