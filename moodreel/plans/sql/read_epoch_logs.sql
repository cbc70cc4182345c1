SELECT study_id, folder[16:] AS experiment, file_name, line_no, try_cast(integers['epoch'] AS INT) AS epoch,
       numbers['loss'] AS loss, numbers['val_loss'] AS val_loss, numbers['time'] AS unix_time
FROM {{log_objects}}
WHERE starts_with(folder, 'training_files/') AND ends_with(file_name, '.json') AND epoch IS NOT NULL
