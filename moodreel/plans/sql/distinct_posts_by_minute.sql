SELECT id, text, sentiment, date_trunc('minute', posted_at) AS minute_start, count(*) AS n_copies
FROM post_archive
GROUP BY ALL
