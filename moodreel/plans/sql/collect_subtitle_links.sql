WITH last_usable AS (
    SELECT film_id, download_link, hit_rank
    FROM subtitle_links
    WHERE lang = 'en' AND download_link IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY film_id ORDER BY hit_rank DESC, download_link DESC) = 1
)
SELECT * FROM (SELECT DISTINCT film_id FROM subtitle_links) LEFT JOIN last_usable USING (film_id)
