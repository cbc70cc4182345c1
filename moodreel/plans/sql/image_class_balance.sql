SELECT class_name, class_id,
       count(*) FILTER (status = 'ok' AND split = 'Training') AS n_training,
       count(*) FILTER (status = 'ok' AND split = 'Test') AS n_test,
       count(*) FILTER (status <> 'ok') AS n_unusable
FROM {{scan_image_folder}}
WHERE status <> 'bad_path'
GROUP BY ALL
