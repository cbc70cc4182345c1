SELECT count(*) AS n_scores, avg(sentiment) AS mean_sentiment, stddev_samp(sentiment) AS std_sentiment
FROM post_archive
WHERE isfinite(sentiment)
