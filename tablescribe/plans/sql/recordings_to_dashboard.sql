SELECT coalesce(campaign, 'Campagna senza nome') AS campaign,
       date_trunc('hour', timezone('UTC', recorded_at) + to_seconds(floor(start))) AS bucket,
       CASE WHEN length(text) > 200 THEN 'unknown' WHEN poor <= 1 THEN 'low' WHEN poor <= 3 THEN 'medium'
            ELSE 'high' END AS party_risk,
       count(*) AS events
FROM (
    SELECT *, count(*) FILTER (length(regexp_extract(text, '[0-9]+')) = 1) OVER (
        PARTITION BY recording_id ORDER BY place ROWS 5 PRECEDING) AS poor
    FROM {{spoken}} WHERE length(text) > 200 OR regexp_matches(text, '[0-9]'))
GROUP BY ALL
