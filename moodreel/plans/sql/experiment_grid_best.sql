WITH records AS {{read_epoch_logs}},
with_units AS (SELECT study_id, unnest([128, 256, 512]) AS units FROM (SELECT DISTINCT study_id FROM records)),
with_dropout AS (SELECT *, unnest(['0.0', '0.35', '0.7']) AS written FROM with_units),
with_layers AS (SELECT *, unnest([1, 2, 3]) AS layers FROM with_dropout),
grid AS (SELECT *, repeat('.' || units || '.' || written, layers)[2:] AS experiment FROM with_layers)
SELECT study_id, experiment, units, written::DOUBLE AS dropout, layers, count(epoch) AS n_records,
       min(val_loss) AS best_val_loss,
       first(epoch ORDER BY val_loss, epoch) FILTER (val_loss IS NOT NULL) AS best_epoch
FROM grid LEFT JOIN records USING (study_id, experiment)
GROUP BY ALL
