SELECT campaign, session_id, doc_id, ts, party_risk, lag(party_risk) OVER game AS from_risk,
       lead(party_risk) OVER game AS next_risk, epoch_us(ts) - epoch_us(lag(ts) OVER game) AS waited,
       row_number() OVER game AS place
FROM {{stored}} WHERE party_risk IN ('low', 'medium', 'high')
WINDOW game AS (PARTITION BY campaign, session_id ORDER BY ts, doc_id)
