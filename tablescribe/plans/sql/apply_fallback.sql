SELECT topic_partition, msg_offset, status, "character", action, roll, roll_type, party_risk, dm_hint
FROM {{annotated}}
