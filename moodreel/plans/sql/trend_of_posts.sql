-- The trend of the broadcast night for the including statement's `posts`.
WITH finite AS (
    SELECT id, text, posted_at, CASE WHEN isfinite(sentiment) THEN sentiment END AS sentiment FROM posts
), standardized AS (
    SELECT *, (sentiment - avg(sentiment) OVER ()) / nullif(stddev_samp(sentiment) OVER (), 0) AS z FROM finite
), minutes AS (
    SELECT posted_at, count(*) AS number_posts, round(avg(z), 4) + 0 AS avg_sentiment
    FROM (SELECT DISTINCT id, text, sentiment, z, date_trunc('minute', posted_at) AS posted_at FROM standardized)
    WHERE posted_at >= '2019-05-20 02:00:00+00' AND posted_at < '2019-05-20 06:00:00+00'
    GROUP BY posted_at
)
SELECT *, CASE WHEN count(avg_sentiment) OVER recent = 5 THEN round(avg(avg_sentiment) OVER recent, 5) + 0
               ELSE avg_sentiment END AS moving_mean
FROM minutes
WINDOW recent AS (ORDER BY posted_at ROWS 4 PRECEDING)
