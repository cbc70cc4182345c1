WITH first_seen AS (
    SELECT flat.*
    FROM {{flatten_posts}} AS flat JOIN raw_posts USING (capture_id)
    QUALIFY row_number() OVER (PARTITION BY flat.id ORDER BY received_at, capture_id) = 1
), texts AS (
    SELECT id AS row_key, text, created_at, hashtags FROM first_seen WHERE lang = 'en' AND text IS NOT NULL
), tagged AS (
    SELECT DISTINCT row_key, lower(unnest(hashtags).text) AS hashtag, created_at, label, score FROM {{scored_texts}}
)
SELECT hashtag, date_trunc('hour', created_at) AS hour_start, count(*) AS n_posts,
       count(*) FILTER (label = 'positive') AS n_positive, avg(score) AS mean_sentiment
FROM tagged
WHERE hashtag IS NOT NULL
GROUP BY ALL
