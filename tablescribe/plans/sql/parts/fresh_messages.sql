WITH RECURSIVE turns AS MATERIALIZED (
    SELECT topic_partition, msg_offset, session_id, text, split_part(text, ' ', 1) AS opening,
           row_number() OVER (PARTITION BY topic_partition, session_id ORDER BY msg_offset) AS turn
    FROM {{messages}}
), judged AS (
    SELECT *, []::VARCHAR[] AS openings, []::BIGINT[] AS offsets, text <> '' AS accepted FROM turns WHERE turn = 1
    UNION ALL
    SELECT *, text <> '' AND NOT list_contains(openings, opening)
    FROM (
        SELECT turns.*,
               if(accepted, list_append(openings, judged.opening)[-5:], openings) AS openings,
               if(accepted, list_append(offsets, judged.msg_offset)[-5:], offsets) AS offsets
        FROM judged JOIN turns
          ON turns.topic_partition = judged.topic_partition AND turns.turn = judged.turn + 1
         AND turns.session_id IS NOT DISTINCT FROM judged.session_id)
)
SELECT topic_partition, msg_offset, session_id, text AS raw_text, offsets AS context_offsets FROM judged WHERE accepted
