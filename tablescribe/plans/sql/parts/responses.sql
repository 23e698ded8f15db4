SELECT * REPLACE (timezone('UTC', finished_at) AS finished_at) FROM model_responses
