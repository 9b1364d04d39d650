-- One unkeyed message per click, value the rendered line's UTF-8 bytes.
SELECT 'clicks' AS topic, CAST(NULL AS BLOB) AS key,
       encode('Event{user=''' || coalesce(user_name, 'null') || ''', url=''' || coalesce(url, 'null')
       || ''', timeStamp='
       || coalesce(strftime(epoch_ms(ts_ms), '%Y-%m-%d %H:%M:%S') || '.'
                   || regexp_replace(lpad(CAST(((ts_ms % 1000) + 1000) % 1000 AS VARCHAR), 3, '0'), '0{1,2}$', ''),
                   'null')
       || '}') AS value
FROM click_log
