WITH posts AS (SELECT * FROM post_archive)
SELECT * FROM {{trend_of_posts}} ORDER BY posted_at
