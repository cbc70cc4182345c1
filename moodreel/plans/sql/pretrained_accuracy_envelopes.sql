SELECT study_id, optimizer, metric, epoch, count(*) AS n_runs,
       min(metric_value) AS min_value, max(metric_value) AS max_value
FROM {{read_run_logs}}
WHERE folder = 'pretrained' AND metric IN ('acc_train', 'acc_val')
GROUP BY ALL
