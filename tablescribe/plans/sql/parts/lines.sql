SELECT file_id, line_no, is_object, clock AS t, text, CASE WHEN untimed THEN 0 ELSE {{clock_seconds}} END AS t_sec
FROM (
    SELECT file_id, line_no, fields IS NOT NULL AS is_object, fields['t'] ->> '$' AS clock,
           CASE WHEN fields IS NOT NULL THEN coalesce(fields['text'] ->> '$', '') END AS text,
           NOT map_contains(fields, 't') AS untimed
    FROM (SELECT *, {{json_fields}} AS fields
          FROM (SELECT *, trim(line_text, {{white_space}}) AS source FROM transcript_lines)
          WHERE source <> ''))
