SELECT arg_min(doc_id, place) AS first_doc_id, campaign, session_id, min(ts) AS started_at, max(ts) AS ended_at,
       count(*) AS events, last(next_risk ORDER BY place) AS next_risk
FROM (SELECT *, place - row_number() OVER (PARTITION BY campaign, session_id ORDER BY place) AS run
      FROM {{risk_steps}} WHERE party_risk = 'high')
GROUP BY campaign, session_id, run HAVING count(*) >= 3
