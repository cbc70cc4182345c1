SELECT study_id, folder, file_name, string_split(file_name, '_')[if(folder = 'vanilla', 2, 3)] AS optimizer,
       line_no AS epoch, unnest(map_keys(numbers)) AS metric, unnest(map_values(numbers)) AS metric_value
FROM {{log_objects}}
WHERE folder IN ('vanilla', 'pretrained') AND optimizer IS NOT NULL
