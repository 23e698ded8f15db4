SELECT topic_partition, msg_offset, session_id, status,
       least(row_number() OVER (PARTITION BY topic_partition, session_id ORDER BY msg_offset) - 1, 5)::INTEGER
           AS context_size
FROM {{annotated}} JOIN {{subscription}} USING (topic_partition)
WHERE status <> 'dropped' AND msg_offset >= first_offset
