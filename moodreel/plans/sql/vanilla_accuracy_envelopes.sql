WITH percent_runs AS (
    SELECT study_id, min(file_name) AS file_name, true AS in_percent
    FROM run_log_lines
    WHERE folder = 'vanilla' AND string_split(file_name, '_')[2] = 'adam'
    GROUP BY study_id
), repaired AS (
    SELECT *, if(in_percent AND metric = 'acc', metric_value / 100, metric_value) AS value
    FROM {{read_run_logs}} LEFT JOIN percent_runs USING (study_id, file_name)
    WHERE folder = 'vanilla' AND metric IN ('acc', 'val_acc') AND (in_percent IS NULL OR epoch <= 150)
)
SELECT study_id, optimizer, metric, epoch, count(*) AS n_runs, min(value) AS min_value, max(value) AS max_value
FROM repaired
GROUP BY ALL
