SELECT file_id, line_no, row_number() OVER (PARTITION BY file_id ORDER BY line_no) - 1 AS seq, {{as_clock}} AS t, text
FROM (SELECT *, t_sec - 600 AS whole_sec FROM {{lines}} WHERE t_sec >= 600 AND t_sec < 1500)
