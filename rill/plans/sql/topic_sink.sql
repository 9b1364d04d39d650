-- One unkeyed message per line, value the line's UTF-8 bytes.
SELECT 'clicks' AS topic, CAST(NULL AS BLOB) AS key, encode(line) AS value FROM text_lines
