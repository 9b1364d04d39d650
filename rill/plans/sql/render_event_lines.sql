-- Event{user='U', url='L', timeStamp=T}, T in UTC with trailing zeros of the millis trimmed.
SELECT seq,
       'Event{user=''' || coalesce(user_name, 'null') || ''', url=''' || coalesce(url, 'null')
       || ''', timeStamp='
       || coalesce(strftime(epoch_ms(ts_ms), '%Y-%m-%d %H:%M:%S') || '.'
                   || regexp_replace(lpad(CAST(((ts_ms % 1000) + 1000) % 1000 AS VARCHAR), 3, '0'), '0{1,2}$', ''),
                   'null')
       || '}' AS line
FROM click_log
