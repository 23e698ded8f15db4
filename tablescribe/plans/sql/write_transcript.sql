SELECT recording_id, seq + 1 AS line_no, t, text FROM {{transcripts}}
