SELECT call_id, extracted, parsed, keep, "character", action, roll, roll_type, party_risk, dm_hint FROM {{calls}}
