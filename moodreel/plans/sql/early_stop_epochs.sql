WITH RECURSIVE epochs AS MATERIALIZED {{vanilla_epochs}},
walk AS (
    SELECT study_id, file_name, count(*) AS n_epochs, 0::BIGINT AS step, NULL::BIGINT AS epoch, 0 AS wait,
           NULL::BIGINT AS best_epoch, NULL::DOUBLE AS best
    FROM epochs
    GROUP BY study_id, file_name
    UNION ALL
    SELECT study_id, file_name, n_epochs, step, epoch, if(improves, 0, wait + 1),
           if(improves, epoch, best_epoch), if(improves, val_loss, best)
    FROM (
        SELECT epochs.*, n_epochs, wait, best_epoch, best,
               val_loss + 0.005::DOUBLE < coalesce(best, 'inf'::DOUBLE) AS improves
        FROM walk JOIN epochs USING (study_id, file_name)
        WHERE epochs.step = walk.step + 1 AND wait < 5
    )
)
SELECT study_id, file_name, n_epochs, CASE WHEN wait = 5 THEN epoch END AS stop_epoch, best_epoch, best AS best_val_loss
FROM walk
WHERE wait = 5 OR step = n_epochs
