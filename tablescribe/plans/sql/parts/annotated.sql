-- Every message as an event, the dropped ones too.
SELECT topic_partition, msg_offset,
       CASE WHEN keep THEN 'ok' WHEN NOT keep THEN 'dropped' ELSE 'fallback' END AS status,
       t AS event_time, session_id, campaign, text AS raw_text,
       if(parsed, "character", '') AS "character", if(parsed, action, left(text, 60)) AS action, roll,
       if(parsed, roll_type, 'other') AS roll_type, if(parsed, party_risk, 'unknown') AS party_risk,
       if(parsed, dm_hint, '(suggerimento non disponibile)') AS dm_hint,
       strftime(sent_at, '%Y-%m-%dT%H:%M:%S.%fZ') AS ingest_ts
FROM {{answered}}
