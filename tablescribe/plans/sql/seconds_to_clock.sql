SELECT recording_id, last_start, {{as_clock}} AS t
FROM recordings LEFT JOIN (
    SELECT recording_id, max(start) AS last_start, floor(max(start))::BIGINT AS whole_sec FROM {{spoken}} GROUP BY ALL
) USING (recording_id)
