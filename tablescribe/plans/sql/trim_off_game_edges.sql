SELECT topic_partition, session_id, first_offset, last_offset,
       count(*) FILTER (first_offset IS NULL OR msg_offset < first_offset) AS intro,
       count(*) FILTER (msg_offset BETWEEN first_offset AND last_offset) AS kept,
       count(*) FILTER (msg_offset > last_offset) AS outro
FROM (
    SELECT *, min(msg_offset) FILTER (keep) OVER whole AS first_offset,
           max(msg_offset) FILTER (keep) OVER whole AS last_offset
    FROM {{answered}} WINDOW whole AS (PARTITION BY topic_partition, session_id))
GROUP BY ALL
