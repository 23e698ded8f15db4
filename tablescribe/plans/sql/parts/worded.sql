SELECT *, regexp_extract_all(lower(concat_ws(' ', raw_text, action, dm_hint)), '[\pL\p{Nd}]+') AS words
FROM stored_events
