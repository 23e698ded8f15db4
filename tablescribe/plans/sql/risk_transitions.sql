SELECT campaign, from_risk, party_risk AS to_risk, count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY campaign, from_risk) AS share, avg(waited) / 1e6 AS mean_seconds
FROM {{risk_steps}} WHERE from_risk IS NOT NULL GROUP BY campaign, from_risk, party_risk
