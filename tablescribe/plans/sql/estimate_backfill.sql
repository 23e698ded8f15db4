WITH billed_calls AS (
    SELECT model_name, latency_ms, list_transform([billed -> 'input_tokens', billed -> 'output_tokens'], lambda count:
               CASE WHEN json_type(count) = 'UBIGINT' AND try_cast(count AS DOUBLE) <= 1e9 THEN count::BIGINT END) AS tokens
    FROM {{replies}}
), rates AS (
    SELECT model_name, count(tokens) AS history_calls, avg(latency_ms) / 1e3 AS seconds,
           avg(tokens[1] * input_cents + tokens[2] * output_cents) / 1e6 AS cents
    FROM model_prices LEFT JOIN (SELECT * FROM billed_calls WHERE list_count(tokens) = 2) USING (model_name) GROUP BY ALL
)
SELECT session_id, model_name, calls, history_calls, calls * cents AS cost_cents, calls * seconds AS serial_seconds
FROM (SELECT session_id, count(*) AS calls FROM {{tagged}} GROUP BY ALL), rates
