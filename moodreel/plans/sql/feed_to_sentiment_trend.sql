WITH texts AS (
    SELECT tracked.id AS row_key, tracked.text, tracked.created_at
    FROM {{tracked_posts}} AS tracked JOIN raw_posts USING (capture_id)
    WHERE tracked.lang = 'en'
    QUALIFY row_number() OVER (PARTITION BY tracked.id ORDER BY received_at, capture_id) = 1
), posts AS (
    SELECT row_key AS id, text, score AS sentiment, created_at AS posted_at FROM {{scored_texts}} WHERE text IS NOT NULL
)
SELECT * FROM {{trend_of_posts}} ORDER BY posted_at
