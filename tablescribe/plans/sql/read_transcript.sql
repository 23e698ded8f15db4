SELECT file_id, line_no,
       CASE WHEN NOT is_object THEN 'malformed' WHEN t_sec IS NULL THEN 'bad_clock' ELSE 'ok' END AS status,
       CASE WHEN is_object THEN row_number() OVER (PARTITION BY file_id, is_object ORDER BY line_no) - 1 END AS seq,
       t, text, t_sec
FROM {{lines}}
