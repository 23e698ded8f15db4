WITH verdicts AS (
    SELECT *, CASE WHEN NOT keep THEN 'dropped' WHEN party_risk IN ('low', 'medium', 'high') THEN party_risk
                   ELSE 'unrated' END AS verdict
    FROM {{calls}} WHERE parsed
), repeated AS (
    SELECT arg_min(verdict, call_id) AS first_verdict, arg_max(verdict, call_id) AS last_verdict
    FROM verdicts GROUP BY topic_partition, msg_offset HAVING count(*) > 1
)
SELECT *, messages / sum(messages) OVER () AS share
FROM (SELECT first_verdict, last_verdict, count(*) AS messages FROM repeated GROUP BY ALL)
