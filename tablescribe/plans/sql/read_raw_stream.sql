SELECT * EXCLUDE (first_offset) FROM {{messages}} JOIN {{subscription}} USING (topic_partition)
WHERE msg_offset >= first_offset
