WITH texts AS (
    SELECT delivery_id AS row_key, id, text, user_id, posted_at, publish_ts
    FROM {{stream_dedup_messages}} JOIN {{decode_messages}} USING (delivery_id)
    WHERE status = 'ok'
)
SELECT row_key AS delivery_id, id::VARCHAR AS id, text, user_id::VARCHAR AS user_id, score AS sentiment,
       posted_at, publish_ts
FROM {{scored_texts}}
