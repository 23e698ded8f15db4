WITH marked AS (
    SELECT *, ts > lag(ts) OVER (PARTITION BY session_id ORDER BY ts) + INTERVAL 30 MINUTE AS after_break
    FROM {{log_events}}
)
SELECT session_id, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS events,
       count(*) FILTER (party_risk = 'high') AS high_risk
FROM (SELECT *, count(*) FILTER (after_break) OVER (PARTITION BY session_id ORDER BY ts) AS sitting FROM marked)
GROUP BY session_id, sitting
