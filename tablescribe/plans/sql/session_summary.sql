SELECT campaign, session_id, count(*) AS events, min(ts) AS first_ts, max(ts) AS last_ts,
       max(t_sec) - min(t_sec) AS game_seconds, count(DISTINCT spelling) AS characters, count(roll) AS rolls,
       count(*) FILTER (party_risk = 'high') AS high_risk, count(*) FILTER (is_fallback) AS fallbacks,
       last(dm_hint ORDER BY ts, doc_id) FILTER (dm_hint <> '' AND NOT is_fallback) AS last_hint
FROM {{stored}} GROUP BY ALL
