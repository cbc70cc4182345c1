WITH placed AS (
    SELECT *, CASE WHEN len(pieces) = 3 AND pieces[1] IN ('Training', 'Test') AND NOT list_contains(pieces, '')
                   THEN pieces END AS layout
    FROM (SELECT *, string_split(file_path, '/') AS pieces FROM image_files)
)
SELECT file_path, layout[1] AS split, layout[2] AS class_name,
       CASE WHEN layout IS NOT NULL THEN dense_rank() OVER (ORDER BY layout[2] NULLS LAST) - 1 END::INT AS class_id,
       height, width, channels,
       CASE WHEN layout IS NULL THEN 'bad_path'
            WHEN height IS NULL OR width IS NULL OR channels IS NULL OR pixel_bytes IS NULL THEN 'unreadable'
            WHEN height < 1 OR width < 1 OR channels NOT IN (1, 3, 4)
                 OR octet_length(pixel_bytes) <> height::HUGEINT * width * channels THEN 'bad_shape'
            ELSE 'ok' END AS status
FROM placed
