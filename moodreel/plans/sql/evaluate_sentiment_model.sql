WITH texts AS (
    SELECT line_no AS row_key, text, sentiment = 4 AS is_positive FROM labeled_posts WHERE sentiment IN (0, 4)
), judged AS (
    SELECT unnest(['all', if(is_positive, 'positive', 'negative')]) AS subset, is_positive,
           (probability > 0.5) = is_positive AS is_correct, least(greatest(probability, 1e-7), 1 - 1e-7) AS p
    FROM {{scored_texts}}
)
SELECT subset, count(*) AS n_posts, count(*) FILTER (is_correct) AS n_correct, n_correct / n_posts AS accuracy,
       avg(-ln(if(is_positive, p, 1 - p))) AS log_loss
FROM judged
GROUP BY subset
