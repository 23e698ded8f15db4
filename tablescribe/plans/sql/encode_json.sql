SELECT doc_id, to_json(struct_pack(
    event_time, session_id, campaign, raw_text, "character", action, roll, roll_type, party_risk, dm_hint, ingest_ts
))::VARCHAR AS message
FROM stored_events
