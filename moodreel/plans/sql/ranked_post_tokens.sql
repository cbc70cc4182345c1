-- Every token of the lower-cased labelled posts, numbered by falling count and then by first appearance.
WITH occurrences AS (
    SELECT line_no, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place
    FROM (SELECT line_no, regexp_extract_all(lower(text), '[^ \t\n!-&(-/:-@\[-`{-~]+') AS tokens FROM labeled_posts)
)
SELECT token, row_number() OVER (ORDER BY count(*) DESC, min([line_no, place]))::INT AS token_id,
       count(*) AS n_occurrences
FROM occurrences
GROUP BY token
