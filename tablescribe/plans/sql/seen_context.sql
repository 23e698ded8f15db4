SELECT topic_partition, msg_offset, session_id, text, context FROM {{seen}}
