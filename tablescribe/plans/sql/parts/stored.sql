SELECT * EXCLUDE (clock) REPLACE (timezone('UTC', ts) AS ts), {{clock_seconds}} AS t_sec,
       nullif(lower(trim("character", {{white_space}})), '') AS spelling,
       dm_hint IS NOT DISTINCT FROM '(suggerimento non disponibile)' AS is_fallback
FROM (SELECT *, event_time AS clock FROM stored_events)
