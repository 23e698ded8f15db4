SELECT campaign, (row_number() OVER (PARTITION BY campaign ORDER BY ts DESC, doc_id DESC))::INTEGER AS feed_pos,
       doc_id, ts, event_time, "character", action, party_risk, dm_hint
FROM {{stored}} QUALIFY feed_pos <= 20
