WITH texts AS (SELECT id, text FROM post_archive)
SELECT id, clean_text, tokens FROM {{tokenized_texts}}
