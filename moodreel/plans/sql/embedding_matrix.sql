WITH ids AS (
    SELECT 0 AS token_id, NULL AS token
    UNION ALL
    SELECT token_id, CASE WHEN token_id < 25000 THEN token END FROM {{ranked_post_tokens}} WHERE token_id <= 25000
)
SELECT token_id, token, word IS NOT NULL AS has_vector, coalesce(vector, repeat([0::FLOAT], 50)) AS vector
FROM ids LEFT JOIN {{read_word_vectors}} ON token = word
