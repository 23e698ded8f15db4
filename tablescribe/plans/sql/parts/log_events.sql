WITH objects AS (
    SELECT *, {{json_fields}} AS fields
    FROM (SELECT DISTINCT msg_offset, sent_at, try(decode(msg_value)) AS source FROM enriched_messages)
), decoded AS (
    SELECT msg_offset, sent_at, fields['event_time'] ->> '$' AS event_time, fields['session_id'] ->> '$' AS session_id,
           fields['campaign'] ->> '$' AS campaign, fields['raw_text'] ->> '$' AS raw_text,
           fields['character'] ->> '$' AS "character", fields['action'] ->> '$' AS action, {{roll}} AS roll,
           fields['roll_type'] ->> '$' AS roll_type, fields['party_risk'] ->> '$' AS party_risk,
           fields['dm_hint'] ->> '$' AS dm_hint, fields['ingest_ts'] ->> '$' AS ingest_ts
    FROM objects WHERE fields IS NOT NULL
), stamped AS (
    SELECT *, CASE WHEN regexp_full_match(
                       ingest_ts, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)')
                   THEN try_cast(ingest_ts AS TIMESTAMPTZ) END AS stamp
    FROM decoded
)
SELECT * EXCLUDE (sent_at, stamp), timezone('UTC', coalesce(stamp, sent_at)) AS ts, stamp IS NOT NULL AS ts_parsed
FROM stamped
