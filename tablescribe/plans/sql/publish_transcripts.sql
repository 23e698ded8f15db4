SELECT file_id, line_no, session_id AS msg_key,
       row_number() OVER (PARTITION BY session_id ORDER BY file_id, line_no) - 1 AS seq, t, text, session_id, campaign
FROM {{tagged}}
