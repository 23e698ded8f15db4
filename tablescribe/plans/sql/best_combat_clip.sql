WITH clips AS (
    SELECT campaign, session_id, t_sec AS start_sec, t_sec + 900 AS end_sec,
           count(*) OVER (game ORDER BY t_sec RANGE BETWEEN CURRENT ROW AND 899 FOLLOWING) AS clip_events,
           count(*) OVER game AS session_events
    FROM (SELECT DISTINCT campaign, session_id, t_sec, raw_text FROM {{stored}}
          WHERE roll_type IN ('attack', 'damage', 'saving_throw') AND t_sec IS NOT NULL)
    WINDOW game AS (PARTITION BY campaign, session_id)
)
SELECT * FROM clips
QUALIFY row_number() OVER (PARTITION BY campaign, session_id ORDER BY clip_events DESC, start_sec) = 1
