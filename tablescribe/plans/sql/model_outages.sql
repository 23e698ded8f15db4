WITH bad AS (
    SELECT model_name, date_trunc('minute', finished_at) AS bucket, count(*) AS calls,
           count(*) FILTER (http_status IS DISTINCT FROM 200) AS failed_calls
    FROM {{responses}} GROUP BY ALL HAVING failed_calls > calls / 2
)
SELECT model_name, min(bucket) AS started_at, max(bucket) + INTERVAL 1 MINUTE AS ended_at,
       sum(calls)::BIGINT AS calls, sum(failed_calls)::BIGINT AS failed_calls
FROM (SELECT *, bucket - to_minutes(row_number() OVER (PARTITION BY model_name ORDER BY bucket)) AS run FROM bad)
GROUP BY model_name, run
