SELECT * FROM {{predict_sentiment}}
