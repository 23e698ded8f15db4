WITH billed_calls AS (
    SELECT *, call_id > min(call_id) OVER (PARTITION BY topic_partition, msg_offset) AS is_repeat,
           list_transform([billed -> 'input_tokens', billed -> 'output_tokens'], lambda count:
               CASE WHEN json_type(count) = 'UBIGINT' AND try_cast(count AS DOUBLE) <= 1e9
                    THEN count::BIGINT ELSE 0 END) AS tokens
    FROM {{replies}}
), priced AS (
    SELECT *, tokens[1] * input_cents + tokens[2] * output_cents AS price
    FROM billed_calls LEFT JOIN {{messages}} USING (topic_partition, msg_offset) LEFT JOIN model_prices USING (model_name)
)
SELECT campaign, model_name, count(*) AS calls, count(*) FILTER (is_repeat) AS repeat_calls,
       sum(tokens[1])::BIGINT AS input_tokens, sum(tokens[2])::BIGINT AS output_tokens,
       sum(price) / 1e6 AS cost_cents, sum(price * is_repeat::INTEGER) / 1e6 AS repeat_cents
FROM priced GROUP BY ALL
