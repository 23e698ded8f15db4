SELECT *, events / sum(events) OVER kind AS share,
       sum(events) OVER (kind ORDER BY roll DESC) / sum(events) OVER kind AS share_at_least
FROM (SELECT roll_type, roll, count(*) AS events FROM stored_events WHERE roll IS NOT NULL GROUP BY ALL)
WINDOW kind AS (PARTITION BY roll_type)
