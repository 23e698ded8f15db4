SELECT pattern, store_name, count(doc_id) AS events, min(ts) AS first_ts, max(ts) AS last_ts
FROM (VALUES ('enriched*'), ('archive*')) AS patterns(pattern) LEFT JOIN {{stored}} ON store_name GLOB pattern
GROUP BY ALL
