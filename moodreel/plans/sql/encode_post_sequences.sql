WITH texts AS (
    SELECT line_no, text FROM labeled_posts
), known AS (
    SELECT line_no, list(token_id ORDER BY place) AS ids
    FROM (SELECT line_no, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place FROM {{tokenized_texts}})
    JOIN {{fit_post_vocabulary}} USING (token)
    GROUP BY line_no
)
SELECT line_no, coalesce(len(ids), 0)::INT AS n_known, list_concat(repeat([0], 50), ids)[-50:] AS token_ids
FROM texts LEFT JOIN known USING (line_no)
