SELECT topic_partition, msg_offset, session_id, sent_at FROM {{messages}} AS sent
WHERE NOT EXISTS (
    SELECT 1 FROM {{responses}} AS answer
    WHERE answer.topic_partition = sent.topic_partition AND answer.msg_offset = sent.msg_offset
      AND http_status = 200 AND finished_at BETWEEN sent_at AND sent_at + INTERVAL 30 SECOND)
