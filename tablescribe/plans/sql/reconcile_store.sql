WITH utterances AS (
    SELECT campaign, session_id, count(msg_offset) AS p, count(*) - count(msg_offset) AS s, min(msg_offset) AS first_offset
    FROM (SELECT campaign, session_id, event_time, raw_text, msg_offset FROM {{log_events}}
          UNION ALL
          SELECT campaign, session_id, event_time, raw_text, NULL FROM stored_events
          WHERE starts_with(store_name, 'enriched'))
    GROUP BY campaign, session_id, event_time, raw_text
)
SELECT campaign, session_id, sum(p)::BIGINT AS published, sum(s)::BIGINT AS "stored",
       sum(greatest(p - s, 0))::BIGINT AS missing, sum(greatest(s - p, 0))::BIGINT AS surplus,
       min(first_offset) FILTER (p > s) AS reload_offset
FROM utterances GROUP BY ALL
