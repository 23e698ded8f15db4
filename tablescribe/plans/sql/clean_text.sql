SELECT recording_id, place - 1 AS seq, {{as_clock}} AS t, text
FROM (SELECT *, CASE WHEN start BETWEEN 0 AND 1e9 THEN floor(start)::BIGINT END AS whole_sec FROM {{segments}})
WHERE text <> ''
