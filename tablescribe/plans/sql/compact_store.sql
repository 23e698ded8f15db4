SELECT coalesce(store_name, 'enriched') AS store_name, ts::DATE AS event_date, ts, event_time, session_id, campaign,
       raw_text, "character", action, roll, roll_type, party_risk, dm_hint, ingest_ts
FROM (SELECT * FROM {{stored}} UNION ALL BY NAME SELECT * FROM {{log_events}})
