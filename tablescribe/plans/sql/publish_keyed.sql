SELECT 'recording-' || recording_id AS msg_key, seq, t, text, msg_key AS session_id,
       coalesce(campaign, 'Campagna senza nome') AS campaign
FROM {{transcripts}} JOIN recordings USING (recording_id)
