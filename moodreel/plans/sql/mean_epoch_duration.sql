WITH gaps AS (
    SELECT *, unix_time - lag(unix_time IGNORE NULLS) OVER in_order AS gap
    FROM {{read_epoch_logs}}
    WINDOW in_order AS (PARTITION BY study_id, experiment ORDER BY epoch, unix_time)
)
SELECT study_id, experiment, count(unix_time) AS n_records, avg(gap) AS mean_seconds FROM gaps GROUP BY ALL
