SELECT *, (sum(events) OVER (PARTITION BY campaign))::BIGINT AS total_events, events / total_events AS share
FROM (SELECT campaign, party_risk, count(*) AS events FROM stored_events GROUP BY ALL)
