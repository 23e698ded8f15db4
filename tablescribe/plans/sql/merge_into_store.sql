WITH existing AS (
    SELECT *, to_json([session_id, campaign, event_time, raw_text])::VARCHAR AS utterance FROM {{stored}}
), incoming AS (
    SELECT *, to_json([session_id, campaign, event_time, raw_text])::VARCHAR AS utterance FROM {{log_events}}
    QUALIFY row_number() OVER (PARTITION BY utterance ORDER BY ts DESC, msg_offset DESC) = 1
), changes AS (
    SELECT *, if(newest IS NULL, 'inserted', 'updated') AS outcome
    FROM incoming LEFT JOIN (SELECT utterance, max(ts) AS newest FROM existing GROUP BY ALL) USING (utterance)
    WHERE newest IS NULL OR ts > newest
)
SELECT doc_id, NULL::BIGINT AS msg_offset, 'kept' AS outcome, session_id, campaign, event_time, raw_text, ts,
       party_risk, dm_hint
FROM existing ANTI JOIN changes USING (utterance)
UNION ALL
SELECT NULL, msg_offset, outcome, session_id, campaign, event_time, raw_text, ts, party_risk, dm_hint FROM changes
