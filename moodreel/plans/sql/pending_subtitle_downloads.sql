SELECT film_id, download_link, film_id || '.gz' IN (SELECT file_name FROM subtitle_files) AS has_archive,
       row_number() OVER (ORDER BY film_id) AS queue_position
FROM {{collect_subtitle_links}}
WHERE download_link IS NOT NULL AND film_id || '.txt' NOT IN (SELECT file_name FROM subtitle_files)
