WITH waits AS (
    SELECT sent_at::DATE AS sent_date, model_name, epoch_us(finished_at) - epoch_us(sent_at) AS waited
    FROM {{deliveries}} JOIN {{responses}} USING (topic_partition, msg_offset)
    QUALIFY call_id = min(call_id) OVER (PARTITION BY topic_partition, msg_offset)
)
SELECT sent_date, model_name, n AS messages, ascending[(50 * n + 99) // 100] AS p50_us,
       ascending[(95 * n + 99) // 100] AS p95_us, ascending[(99 * n + 99) // 100] AS p99_us, ascending[n] AS max_us
FROM (SELECT sent_date, model_name, count(*) AS n, list(waited ORDER BY waited) AS ascending FROM waits GROUP BY ALL)
