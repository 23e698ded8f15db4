SELECT *, sum(delay_sec) OVER (PARTITION BY file_id ORDER BY line_no) AS replay_sec
FROM (
    SELECT file_id, line_no,
           least(greatest(coalesce(gap_sec, 0) / if(speed > 0 AND isfinite(speed), speed, 8), 0), 30) AS delay_sec
    FROM {{gaps}} LEFT JOIN transcript_files USING (file_id))
