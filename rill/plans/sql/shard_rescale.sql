-- Shard = reader * 2 + (rank by seq within the reader) mod 2.
SELECT seq, user_name, url, ts_ms, reader,
       CAST(reader * 2 + (row_number() OVER (PARTITION BY reader ORDER BY seq) - 1) % 2 AS INTEGER) AS shard
FROM click_log
