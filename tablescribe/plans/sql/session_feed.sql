SELECT doc_id, session_id, row_number() OVER (PARTITION BY session_id ORDER BY t_sec NULLS LAST, ts, doc_id) AS feed_pos,
       t_sec, event_time, "character", action, party_risk, dm_hint
FROM {{stored}}
