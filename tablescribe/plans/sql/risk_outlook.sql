WITH RECURSIVE odds AS MATERIALIZED (
    SELECT campaign, level,
           coalesce(avg((party_risk = 'low')::INTEGER) FILTER (from_risk = level), (level = 'low')::INTEGER) AS to_low,
           coalesce(avg((party_risk = 'medium')::INTEGER) FILTER (from_risk = level), (level = 'medium')::INTEGER)
               AS to_medium,
           coalesce(avg((party_risk = 'high')::INTEGER) FILTER (from_risk = level), 0) AS to_high
    FROM (SELECT *, unnest(['low', 'medium']) AS level FROM {{risk_steps}}) GROUP BY campaign, level
), chances AS (
    SELECT campaign, level AS from_risk, 1 AS horizon, to_high AS chance FROM odds
    UNION ALL
    SELECT odds.campaign, level, horizon + 1, to_high + sum(chance * if(from_risk = 'low', to_low, to_medium))
    FROM chances JOIN odds ON odds.campaign IS NOT DISTINCT FROM chances.campaign
    WHERE horizon < 10 GROUP BY odds.campaign, level, horizon, to_high
)
SELECT * FROM chances
