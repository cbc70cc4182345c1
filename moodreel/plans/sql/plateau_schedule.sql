WITH RECURSIVE epochs AS MATERIALIZED {{vanilla_epochs}},
walk AS (
    SELECT DISTINCT study_id, file_name, 0::BIGINT AS step, NULL::BIGINT AS epoch, 0 AS wait, '-inf'::DOUBLE AS best,
           0.001::DOUBLE AS learning_rate
    FROM epochs
    UNION ALL
    SELECT study_id, file_name, epochs.step, epochs.epoch, if(val_acc > best + 0.005::DOUBLE, 0, wait % 3 + 1),
           if(val_acc > best + 0.005::DOUBLE, val_acc, best), if(wait = 3, learning_rate / 2, learning_rate)
    FROM walk JOIN epochs USING (study_id, file_name)
    WHERE epochs.step = walk.step + 1
)
SELECT study_id, file_name, epoch, learning_rate, wait = 3 AS is_cut FROM walk WHERE step > 0
