WITH windowed AS (
    SELECT to_timestamp(floor(epoch(scored.publish_ts) / 10) * 10) AS window_start, posted_at, sentiment, delivered_at
    FROM {{stream_score_messages}} AS scored JOIN post_messages USING (delivery_id)
)
SELECT window_start, to_timestamp(floor(avg(epoch(posted_at)))) AS posted_at, avg(sentiment) AS sentiment,
       count(*) AS n_posts
FROM windowed
WHERE delivered_at < window_start + INTERVAL 610 SECONDS
GROUP BY window_start
