WITH timed AS (
    SELECT *, {{clock_seconds}} AS t_sec FROM (SELECT *, t AS clock FROM {{messages}})
), marked AS (
    SELECT *, coalesce(t_sec < lag(t_sec) OVER (PARTITION BY topic_partition, session_id ORDER BY msg_offset), true)
        AS is_new
    FROM timed WHERE t_sec IS NOT NULL
), numbered AS (
    SELECT *, (sum(is_new::INTEGER) OVER (PARTITION BY topic_partition, session_id ORDER BY msg_offset))::BIGINT AS run_no
    FROM marked
)
SELECT topic_partition, session_id, run_no, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       arg_min(t_sec, msg_offset) AS first_sec, arg_max(t_sec, msg_offset) AS last_sec, count(*) AS messages
FROM numbered GROUP BY ALL
