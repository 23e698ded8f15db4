SELECT topic_partition, msg_offset, sent_at, fields['t'] ->> '$' AS t, coalesce(fields['text'] ->> '$', '') AS text,
       fields['session_id'] ->> '$' AS session_id, fields['campaign'] ->> '$' AS campaign
FROM {{deliveries}} WHERE fields IS NOT NULL
