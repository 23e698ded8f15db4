SELECT * EXCLUDE (ts_parsed) FROM {{log_events}}
