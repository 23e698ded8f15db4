SELECT msg_offset, campaign, session_id, lag(msg_offset, 2) OVER game AS first_offset, ts, "character", dm_hint
FROM {{log_events}} WHERE party_risk IN ('low', 'medium', 'high')
WINDOW game AS (PARTITION BY campaign, session_id ORDER BY msg_offset)
QUALIFY party_risk = 'high' AND lag(party_risk, 1) OVER game = 'high' AND lag(party_risk, 2) OVER game = 'high'
    AND lag(party_risk, 3) OVER game IS DISTINCT FROM 'high'
