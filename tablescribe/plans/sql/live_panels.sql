WITH hourly AS (SELECT date_trunc('hour', ts) AS bucket, party_risk FROM {{log_events}})
SELECT ['risk_histogram', 'histogram', 'risk', 'total'][1 + grouping(bucket, party_risk)] AS panel, bucket, party_risk,
       count(*) AS events, CASE WHEN panel = 'risk' THEN count(*) / (SELECT count(*) FROM hourly) END AS share
FROM hourly GROUP BY CUBE (bucket, party_risk)
