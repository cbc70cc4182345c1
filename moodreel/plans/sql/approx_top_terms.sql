WITH texts AS (
    SELECT text, date_trunc('hour', posted_at) AS hour_start FROM post_archive WHERE posted_at IS NOT NULL
), counts AS (
    SELECT hour_start, term, count(*) AS approx_count
    FROM (SELECT hour_start, unnest(tokens) AS term FROM {{tokenized_texts}})
    WHERE term NOT IN (SELECT word_form FROM lexicon WHERE is_stop)
    GROUP BY ALL
)
SELECT hour_start, row_number() OVER (PARTITION BY hour_start ORDER BY approx_count DESC, term)::INT AS term_rank,
       term, approx_count
FROM counts
QUALIFY term_rank <= 20
