SELECT * EXCLUDE (ts, ts_parsed) FROM {{log_events}}
