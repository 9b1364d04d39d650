-- Each click's UTC event-time hour bucket and its rendered line.
SELECT CASE WHEN ts_ms IS NULL THEN NULL ELSE strftime(epoch_ms(ts_ms), '%Y-%m-%d--%H') END AS bucket,
       'Event{user=''' || coalesce(user_name, 'null') || ''', url=''' || coalesce(url, 'null')
       || ''', timeStamp='
       || coalesce(strftime(epoch_ms(ts_ms), '%Y-%m-%d %H:%M:%S') || '.'
                   || regexp_replace(lpad(CAST(((ts_ms % 1000) + 1000) % 1000 AS VARCHAR), 3, '0'), '0{1,2}$', ''),
                   'null')
       || '}' AS line
FROM click_log
