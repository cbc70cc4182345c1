SELECT user_id, date_trunc('hour', posted_at) AS hour_start, count(*) AS n_rows, count(DISTINCT id) AS n_posts,
       avg(sentiment) FILTER (isfinite(sentiment)) AS mean_sentiment
FROM post_archive
WHERE posted_at >= '2019-05-20 02:00:00+00' AND posted_at < '2019-05-20 06:00:00+00'
GROUP BY ALL
