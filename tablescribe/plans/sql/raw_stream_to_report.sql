SELECT topic_partition, msg_offset, campaign, session_id,
       row_number() OVER (game ORDER BY t_sec NULLS LAST, ingest_ts, msg_offset, topic_partition) AS feed_pos,
       event_time, "character", action, dm_hint, count(*) OVER game AS session_events,
       count(*) FILTER (status = 'fallback') OVER game AS session_fallbacks
FROM (SELECT *, {{clock_seconds}} AS t_sec FROM (SELECT *, event_time AS clock FROM {{annotated}}))
WHERE status <> 'dropped'
WINDOW game AS (PARTITION BY campaign, session_id)
QUALIFY party_risk = 'high'
