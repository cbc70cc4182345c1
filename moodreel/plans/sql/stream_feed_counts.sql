SELECT date_trunc('minute', received_at) AS minute_start, count(*) AS n_received,
       count(*) - count(valid.id) AS n_invalid, count(tracked.id) AS n_tracked,
       count(*) FILTER (tracked.lang = 'en') AS n_published
FROM raw_posts
LEFT JOIN {{flatten_posts}} AS valid USING (capture_id)
LEFT JOIN {{tracked_posts}} AS tracked USING (capture_id)
GROUP BY ALL
