SELECT capture_id, id::VARCHAR AS message_key,
       json_object('text', text, 'user_id', user_id, 'id', id, 'posted_at', posted_at)::VARCHAR AS body,
       text, user_id, posted_at
FROM (SELECT *, strftime(make_timestamp(epoch_us(created_at)), '%Y-%m-%d %H:%M:%S') AS posted_at FROM {{tracked_posts}})
WHERE lang = 'en'
