SELECT call_id, reply FROM {{replies}}
