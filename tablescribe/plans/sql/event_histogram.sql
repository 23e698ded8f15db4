SELECT *, (sum(events) OVER (ORDER BY bucket))::BIGINT AS total_events
FROM (SELECT date_trunc('minute', ts) AS bucket, count(*) AS events FROM {{stored}} GROUP BY ALL)
