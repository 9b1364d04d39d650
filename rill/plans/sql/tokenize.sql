-- Tokens of each line split on ' ': inner and leading empties kept, trailing ones dropped.
SELECT path, line_no, CAST(i - 1 AS INTEGER) AS pos, tok AS token
FROM (SELECT path, line_no, unnest(t) AS tok, generate_subscripts(t, 1) AS i
      FROM (SELECT path, line_no,
                   CASE WHEN line = '' THEN ['']
                        WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                        ELSE string_split(rtrim(line, ' '), ' ') END AS t
            FROM text_lines))
