-- The epochs of the runs trained from scratch, numbered from 1 as `step`.
SELECT study_id, file_name, epoch, row_number() OVER (PARTITION BY study_id, file_name ORDER BY epoch) AS step,
       max(metric_value) FILTER (metric = 'val_loss') AS val_loss,
       max(metric_value) FILTER (metric = 'val_acc') AS val_acc
FROM {{read_run_logs}}
WHERE folder = 'vanilla'
GROUP BY study_id, file_name, epoch
