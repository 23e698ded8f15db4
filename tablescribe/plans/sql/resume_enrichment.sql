SELECT topic_partition, msg_offset, session_id, status, coalesce(list(msg_offset) OVER (
    PARTITION BY topic_partition, session_id ORDER BY msg_offset ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING
), []) AS context_offsets
FROM {{annotated}} WHERE status <> 'dropped'
