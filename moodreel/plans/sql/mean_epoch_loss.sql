SELECT study_id, file_name, try_cast(integers['epoch'] AS INT) AS epoch, doc ->> 'split' AS split,
       count(*) AS n_batches, sum(integers['size'])::BIGINT AS n_examples,
       sum(numbers['loss']) / sum(integers['size']) AS mean_loss
FROM {{log_objects}}
WHERE folder = 'batches' AND epoch IS NOT NULL AND json_type(doc, 'split') = 'VARCHAR'
  AND integers['size'] > 0 AND numbers['loss'] IS NOT NULL
GROUP BY ALL
