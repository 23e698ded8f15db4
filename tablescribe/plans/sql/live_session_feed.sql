SELECT msg_offset, session_id,
       (row_number() OVER (PARTITION BY session_id ORDER BY ts DESC, msg_offset DESC))::INTEGER AS feed_pos,
       ts, event_time, "character", action, party_risk, dm_hint
FROM {{log_events}} QUALIFY feed_pos <= 5
