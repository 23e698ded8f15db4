SELECT topic_partition, msg_offset, model_name, http_status, reply,
       CASE WHEN call_id IS NULL THEN 'no_call' WHEN http_status IS NULL THEN 'no_answer'
            WHEN http_status <> 200 THEN 'http_error' WHEN reply IS NULL THEN 'bad_body' END AS error
FROM {{answered}}
