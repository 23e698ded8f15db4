SELECT msg_offset, session_id, campaign, event_time, raw_text, party_risk, ingest_ts FROM {{log_events}}
QUALIFY msg_offset = min(msg_offset) OVER (PARTITION BY session_id, campaign, event_time, raw_text)
