SELECT call_id, extracted FROM {{calls}}
