SELECT campaign, session_id, count(*) AS messages, count(*) FILTER (status = 'ok') AS ok,
       count(*) FILTER (status = 'fallback') AS fallback, count(*) FILTER (status = 'dropped') AS dropped,
       count(*) FILTER (status <> 'dropped') / count(*) AS kept_share
FROM {{annotated}} GROUP BY ALL
