SELECT file_id, line_no, t_sec, t_sec - lag(t_sec) OVER (PARTITION BY file_id ORDER BY line_no) AS gap_sec
FROM {{lines}} WHERE is_object
