SELECT msg_offset, ingest_ts, ts, ts_parsed FROM {{log_events}}
