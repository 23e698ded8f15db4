SELECT * FROM {{messages}} LEFT JOIN (
    SELECT * FROM {{calls}} QUALIFY call_id = max(call_id) OVER (PARTITION BY topic_partition, msg_offset)
) USING (topic_partition, msg_offset)
