SELECT topic_partition, min(msg_offset) AS first_offset
FROM raw_messages WHERE sent_at >= TIMESTAMPTZ '2026-03-14 20:30:00+00' GROUP BY ALL
