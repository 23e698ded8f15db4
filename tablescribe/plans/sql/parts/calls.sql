WITH cut AS (
    SELECT *, CASE WHEN contains(reply, '{') AND contains(reply, '}')
                   THEN regexp_extract(reply, '(?s)\{.*\}') ELSE reply END AS source
    FROM {{replies}}
), filled AS (
    SELECT *, CASE WHEN given IS NOT NULL THEN map_concat(MAP {
        'is_game_event': 'true', 'character': '""', 'action': '""', 'roll_type': '"other"',
        'party_risk': '"unknown"', 'dm_hint': '""'}::MAP(VARCHAR, JSON), given) END AS fields
    FROM (SELECT *, {{json_fields}} AS given FROM cut)
)
SELECT * EXCLUDE (source, given, fields), source AS extracted, fields IS NOT NULL AS parsed,
       NOT regexp_full_match(fields['is_game_event']::VARCHAR, 'null|false|-?0(\.0)?|""|\[\]|\{\}') AS keep,
       fields['character'] ->> '$' AS "character", fields['action'] ->> '$' AS action, {{roll}} AS roll,
       fields['roll_type'] ->> '$' AS roll_type, fields['party_risk'] ->> '$' AS party_risk,
       fields['dm_hint'] ->> '$' AS dm_hint
FROM filled
