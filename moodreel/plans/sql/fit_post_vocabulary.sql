SELECT * FROM {{ranked_post_tokens}} WHERE token_id < 25000
