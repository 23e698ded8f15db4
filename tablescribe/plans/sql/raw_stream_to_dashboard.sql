SELECT left(ingest_ts, 10)::DATE AS event_date, party_risk, count(*) AS events
FROM {{annotated}} WHERE status <> 'dropped' GROUP BY ALL
