SELECT ['week', 'campaign', 'all'][1 + grouping(campaign) + grouping(week_start)] AS grain, campaign, week_start,
       count(*) AS events, count(DISTINCT session_id) AS sessions, count(*) FILTER (party_risk = 'high') AS high_risk,
       high_risk / nullif(count(*) FILTER (party_risk IN ('low', 'medium', 'high')), 0) AS high_share
FROM (SELECT *, date_trunc('week', ts)::DATE AS week_start FROM {{stored}})
GROUP BY ROLLUP (campaign, week_start)
