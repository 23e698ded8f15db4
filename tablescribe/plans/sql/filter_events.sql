SELECT doc_id, ts, session_id, event_time, "character", action, party_risk, dm_hint
FROM {{stored}} WHERE party_risk = 'high' AND campaign = 'Campagna senza nome'
