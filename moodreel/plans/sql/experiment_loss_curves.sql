WITH analyses AS (
    SELECT analysis, unnest(list_append(compared, '512.0.7.512.0.7')) AS experiment
    FROM (VALUES ('dropout', ['512.0.0.512.0.0', '512.0.35.512.0.35']),
                 ('layers', ['512.0.7', '512.0.7.512.0.7.512.0.7']),
                 ('hidden units', ['128.0.7.128.0.7', '256.0.7.256.0.7']),
                 ('data', ['512.0.7.512.0.7.full'])) AS listed (analysis, compared)
)
SELECT study_id, analysis, experiment, unnest(['training', 'test']) AS series, record_no, epoch,
       unnest([loss, val_loss]) AS loss
FROM {{numbered_epoch_records}} JOIN analyses USING (experiment)
