SELECT *, coalesce(list({'t': t, 'text': text}) OVER (
    PARTITION BY topic_partition, session_id ORDER BY msg_offset ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING
), []) AS context
FROM {{messages}}
