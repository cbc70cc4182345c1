SELECT *, avg(sentiment) OVER () AS mean_sentiment, stddev_samp(sentiment) OVER () AS std_sentiment,
       (sentiment - mean_sentiment) / nullif(std_sentiment, 0) AS sentiment_norm
FROM (SELECT id, posted_at, CASE WHEN isfinite(sentiment) THEN sentiment END AS sentiment FROM post_archive)
