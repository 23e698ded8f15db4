SELECT topic_partition, msg_offset, session_id, count(*) OVER earlier AS seq, t,
       greatest(coalesce((epoch_us(max(sent_at) OVER earlier) - epoch_us(sent_at)) // 1000, 0), 0) AS late_ms
FROM {{messages}}
WINDOW earlier AS (
    PARTITION BY topic_partition, session_id ORDER BY msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
