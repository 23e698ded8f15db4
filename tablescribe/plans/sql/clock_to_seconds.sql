SELECT doc_id, event_time, t_sec FROM {{stored}}
