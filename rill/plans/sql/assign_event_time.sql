-- Each click with the instant of its ts_ms.
SELECT seq, user_name, url, ts_ms, epoch_ms(ts_ms) AS event_time FROM click_log
