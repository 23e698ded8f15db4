WITH shown AS (
    SELECT * FROM {{stored}} WHERE starts_with(store_name, 'enriched') QUALIFY ts >= max(ts) OVER () - INTERVAL 1 HOUR
)
SELECT panel, bucket, party_risk, feed_pos, events, share, event_time, "character", action, dm_hint
FROM (
    SELECT 'total' AS panel, count(*) AS events FROM shown
    UNION ALL BY NAME
    SELECT 'risk' AS panel, party_risk, count(*) AS events, count(*) / (SELECT count(*) FROM shown) AS share
    FROM shown GROUP BY party_risk
    UNION ALL BY NAME
    SELECT 'histogram' AS panel, date_trunc('minute', ts) AS bucket, party_risk, count(*) AS events
    FROM shown GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'feed' AS panel, (row_number() OVER (ORDER BY ts DESC, doc_id DESC))::INTEGER AS feed_pos,
           event_time, "character", action, party_risk, dm_hint
    FROM shown QUALIFY feed_pos <= 500)
