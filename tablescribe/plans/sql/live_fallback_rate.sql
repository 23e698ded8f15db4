SELECT window_start, count(*) AS events, count(*) FILTER (dm_hint = '(suggerimento non disponibile)') AS fallbacks,
       fallbacks / count(*) AS fallback_share, fallback_share > 0.5 AS alarm
FROM (SELECT dm_hint, time_bucket(INTERVAL 5 MINUTE, ts) - to_minutes(unnest([0, 5, 10])) AS window_start
      FROM {{log_events}})
GROUP BY window_start
