WITH moves AS (
    SELECT topic_partition, sent_at AS moved_at, true AS enters FROM {{deliveries}}
    UNION ALL
    SELECT topic_partition, greatest(min(finished_at), sent_at), false
    FROM {{deliveries}} JOIN {{responses}} USING (topic_partition, msg_offset)
    GROUP BY topic_partition, msg_offset, sent_at
)
SELECT *, (sum(sent - answered) OVER (PARTITION BY topic_partition ORDER BY bucket))::BIGINT AS backlog
FROM (
    SELECT topic_partition, date_trunc('minute', moved_at) AS bucket, count(*) FILTER (enters) AS sent,
           count(*) FILTER (NOT enters) AS answered
    FROM moves GROUP BY ALL)
