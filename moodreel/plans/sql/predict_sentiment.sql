WITH texts AS (SELECT line_no AS row_key, text FROM labeled_posts)
SELECT row_key AS line_no, label, score FROM {{scored_texts}}
