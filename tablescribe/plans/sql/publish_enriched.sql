SELECT * EXCLUDE (store_name, ts) FROM stored_events
