WITH clips AS (
    SELECT recording_id,
           coalesce((SELECT {{clock_seconds}} FROM (SELECT clip_start AS clock)), 0) AS from_sec,
           coalesce((SELECT {{clock_seconds}} FROM (SELECT clip_end AS clock)), 359999) AS to_sec
    FROM recordings WHERE is_link AND (clip_start <> '' OR clip_end <> '')
), clipped AS (
    SELECT *, floor(start - coalesce(from_sec, 0))::BIGINT AS whole_sec
    FROM {{spoken}} LEFT JOIN clips USING (recording_id)
    WHERE from_sec IS NULL OR (start >= from_sec AND start < to_sec)
)
SELECT recording_id, row_number() OVER (PARTITION BY recording_id ORDER BY place) - 1 AS seq, {{as_clock}} AS t, text
FROM clipped
