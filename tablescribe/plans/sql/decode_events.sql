SELECT topic_partition, msg_offset, deliveries,
       CASE WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'empty' WHEN NOT {{is_json}} THEN 'malformed'
            WHEN fields IS NULL THEN 'not_object' ELSE 'ok' END AS status,
       t, text, session_id, campaign,
       CASE WHEN fields IS NOT NULL THEN coalesce(msg_key = encode(session_id), false) END AS key_matches
FROM {{deliveries}} LEFT JOIN {{messages}} USING (topic_partition, msg_offset)
