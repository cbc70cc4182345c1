SELECT posted_at, count(*) AS number_posts, avg(sentiment) AS mean_sentiment,
       round((avg(sentiment) - (SELECT stats.mean_sentiment FROM {{score_stats}} AS stats))
             / (SELECT nullif(std_sentiment, 0) FROM {{score_stats}}), 4) + 0 AS avg_sentiment
FROM (
    SELECT DISTINCT id, text, CASE WHEN isfinite(sentiment) THEN sentiment END AS sentiment,
           date_trunc('minute', posted_at) AS posted_at
    FROM post_archive
)
WHERE posted_at IS NOT NULL
GROUP BY posted_at
