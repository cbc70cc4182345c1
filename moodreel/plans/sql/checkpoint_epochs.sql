SELECT study_id, experiment, record_no, epoch, val_loss,
       coalesce(val_loss < coalesce(min(val_loss) OVER earlier, 'inf'::DOUBLE), false) AS is_best,
       record_no % 5 = 4 AS is_periodic
FROM {{numbered_epoch_records}}
WINDOW earlier AS (PARTITION BY study_id, experiment ORDER BY record_no ROWS UNBOUNDED PRECEDING EXCLUDE CURRENT ROW)
