SELECT doc_id, row_number() OVER (ORDER BY ts, doc_id) AS feed_pos,
       CASE WHEN ts >= newest - INTERVAL 15 MINUTE THEN 15 WHEN ts >= newest - INTERVAL 30 MINUTE THEN 30
            ELSE 60 END AS range_minutes,
       ts, event_time, "character", action, party_risk, dm_hint
FROM (SELECT *, max(ts) OVER () AS newest FROM {{stored}})
WHERE ts >= newest - INTERVAL 60 MINUTE
