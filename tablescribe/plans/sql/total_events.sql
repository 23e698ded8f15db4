SELECT count(*) AS events FROM stored_events
