-- The epoch records with their place in their experiment.
SELECT *, (row_number() OVER in_order - 1)::INT AS record_no
FROM {{read_epoch_logs}}
WINDOW in_order AS (PARTITION BY study_id, experiment ORDER BY epoch, unix_time NULLS LAST, file_name, line_no)
