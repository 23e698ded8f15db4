SELECT topic_partition, msg_offset, strftime(sent_at, '%Y-%m-%dT%H:%M:%S.%fZ') AS ingest_ts FROM {{deliveries}}
