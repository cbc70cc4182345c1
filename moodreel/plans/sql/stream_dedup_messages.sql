SELECT delivery_id, message_key, body, publish_ts, delivered_at
FROM post_messages
QUALIFY message_key IS NULL OR row_number() OVER (PARTITION BY message_key ORDER BY delivered_at, delivery_id) = 1
