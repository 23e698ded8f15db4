SELECT store_name, session_id, party_risk, count(*) AS events
FROM (
    SELECT store_name, session_id, party_risk FROM stored_events WHERE store_name <> 'enriched'
    UNION ALL
    SELECT 'enriched', session_id, party_risk FROM {{annotated}} WHERE status <> 'dropped')
GROUP BY ALL
