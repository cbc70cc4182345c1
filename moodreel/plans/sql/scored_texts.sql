-- The rows of the including statement's `texts`, told apart by `row_key`, as the lexicon's polarities score them.
WITH known AS (
    SELECT row_key, polarity
    FROM (SELECT row_key, unnest(tokens) AS word_form, generate_subscripts(tokens, 1) AS place FROM {{tokenized_texts}})
    JOIN lexicon USING (word_form)
    WHERE polarity IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY row_key ORDER BY place DESC) <= 50
)
SELECT texts.*,
       1 / (1 + exp(-coalesce(total, 0))) AS probability,
       round_even(probability, 4) AS score,
       CASE WHEN total > 0 THEN 'positive' ELSE 'negative' END AS label
FROM texts LEFT JOIN (SELECT row_key, sum(polarity) AS total FROM known GROUP BY row_key) USING (row_key)
