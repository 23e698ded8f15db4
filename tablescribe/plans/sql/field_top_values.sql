WITH tallies AS (
    SELECT field_name, field_value, count(*) AS events
    FROM (SELECT unnest(['campaign', 'session_id', 'character', 'roll_type', 'party_risk']) AS field_name,
                 unnest([campaign, session_id, "character", roll_type, party_risk]) AS field_value
          FROM stored_events)
    GROUP BY ALL
)
SELECT field_name, (row_number() OVER (field ORDER BY field_value IS NULL, events DESC, field_value))::INTEGER AS value_no,
       field_value, events, events / sum(events) OVER field AS share, count(field_value) OVER field AS distinct_values,
       coalesce(max(events) FILTER (field_value IS NULL) OVER field, 0) AS null_events
FROM tallies WINDOW field AS (PARTITION BY field_name)
QUALIFY value_no <= 10 AND field_value IS NOT NULL
