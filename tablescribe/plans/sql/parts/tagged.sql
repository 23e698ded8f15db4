SELECT file_id, line_no, t, text, coalesce(session_id, 'session-001') AS session_id,
       coalesce(campaign, 'Campagna senza nome') AS campaign
FROM {{lines}} LEFT JOIN transcript_files USING (file_id) WHERE is_object
