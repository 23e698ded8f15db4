SELECT doc_id, store_name, session_id, campaign, event_time, ts, party_risk, count(*) OVER alike AS copies
FROM {{stored}}
WINDOW alike AS (PARTITION BY store_name, session_id, campaign, event_time, raw_text)
QUALIFY row_number() OVER (alike ORDER BY is_fallback, ts, doc_id) = 1
