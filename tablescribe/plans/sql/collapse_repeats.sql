WITH marked AS (
    SELECT *, lower(text) IS DISTINCT FROM lag(lower(text)) OVER (PARTITION BY recording_id ORDER BY place) AS is_new
    FROM {{spoken}}
), numbered AS (
    SELECT *, (sum(is_new::INTEGER) OVER (PARTITION BY recording_id ORDER BY place))::BIGINT - 1 AS seq FROM marked
)
SELECT recording_id, seq, arg_min(text, place) AS text, floor(arg_min(start, place))::BIGINT AS first_sec,
       floor(arg_max(start, place))::BIGINT AS last_sec, count(*) AS utterances
FROM numbered GROUP BY ALL
