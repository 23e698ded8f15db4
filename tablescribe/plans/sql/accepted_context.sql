WITH counted AS (
    SELECT *, keep IS NOT FALSE AS kept, count(*) FILTER (keep IS NOT FALSE) OVER (
        PARTITION BY topic_partition, session_id ORDER BY msg_offset) AS kept_so_far
    FROM {{answered}}
), trails AS (
    SELECT topic_partition, session_id, kept_so_far, list({'t': t, 'text': text}) OVER (
        PARTITION BY topic_partition, session_id ORDER BY msg_offset ROWS 4 PRECEDING) AS trail
    FROM counted WHERE kept
)
SELECT m.topic_partition, m.msg_offset, m.session_id, m.kept, coalesce(trail, []) AS context
FROM counted AS m LEFT JOIN trails
  ON m.topic_partition = trails.topic_partition AND m.session_id IS NOT DISTINCT FROM trails.session_id
 AND m.kept_so_far - m.kept::INTEGER = trails.kept_so_far
