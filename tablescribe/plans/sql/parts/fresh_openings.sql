WITH RECURSIVE turns AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY file_id, line_no) AS turn FROM {{tagged}}
), judged AS (
    SELECT file_id, line_no, session_id, text, text <> '' AS accepted, []::VARCHAR[] AS context_texts, turn
    FROM turns WHERE turn = 1
    UNION ALL
    SELECT file_id, line_no, session_id, text,
           text <> '' AND NOT list_contains(
               list_transform(heard, lambda said: split_part(said, ' ', 1)), split_part(text, ' ', 1)),
           heard, turn
    FROM (
        SELECT turns.*, if(accepted, list_append(context_texts, judged.text)[-5:], context_texts) AS heard
        FROM judged JOIN turns ON turns.session_id = judged.session_id AND turns.turn = judged.turn + 1)
)
SELECT * EXCLUDE (turn) FROM judged
