SELECT *, ts::DATE AS event_date FROM {{log_events}}
