-- One cell per distinct token under row 'rowkey', family 'info', value '1'.
SELECT DISTINCT 'rowkey' AS row_key, 'info' AS family, tok AS qualifier, '1' AS value
FROM (SELECT unnest(CASE WHEN line = '' THEN ['']
                         WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                         ELSE string_split(rtrim(line, ' '), ' ') END) AS tok
      FROM text_lines)
