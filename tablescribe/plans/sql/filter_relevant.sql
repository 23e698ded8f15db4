SELECT topic_partition, msg_offset, session_id, raw_text AS text, status FROM {{annotated}} WHERE status <> 'dropped'
