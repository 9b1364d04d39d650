-- Every message of topic 'shop.clicks' with its body as UTF-8 text (null if not UTF-8).
SELECT topic, partition, "offset", msg_ts,
       CASE WHEN value IS NULL THEN NULL
            WHEN try(decode(value)) IS NULL THEN NULL
            ELSE decode(value) END AS value_text
FROM topic_messages WHERE topic = 'shop.clicks'
