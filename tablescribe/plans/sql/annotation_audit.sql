SELECT doc_id, rule.name AS violation, rule.detail AS detail, campaign
FROM (
    SELECT doc_id, campaign, unnest([
        {name: 'roll_type', detail: roll_type,
         holds: roll_type IN ('attack', 'skill', 'saving_throw', 'damage', 'other')},
        {name: 'party_risk', detail: party_risk, holds: party_risk IN ('low', 'medium', 'high')},
        {name: 'action_length', detail: action_words::VARCHAR, holds: action_words <= 12},
        {name: 'hint_length', detail: hint_words::VARCHAR, holds: hint_words <= 35},
        {name: 'unspoken_roll', detail: roll::VARCHAR,
         holds: roll IS NULL OR list_contains(regexp_extract_all(raw_text, '[0-9]+'), roll::VARCHAR)}]) AS rule
    FROM (SELECT *, len(regexp_extract_all(coalesce(action, ''), '[^' || {{white_space}} || ']+')) AS action_words,
                 len(regexp_extract_all(coalesce(dm_hint, ''), '[^' || {{white_space}} || ']+')) AS hint_words
          FROM {{stored}} WHERE NOT is_fallback))
WHERE rule.holds IS NOT TRUE
