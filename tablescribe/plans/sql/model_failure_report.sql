SELECT *, calls / sum(calls) OVER (PARTITION BY call_date, model_name) AS share
FROM (
    SELECT finished_at::DATE AS call_date, model_name,
           CASE WHEN http_status IS NULL THEN 'no_answer' WHEN http_status <> 200 THEN 'http_' || http_status
                WHEN reply IS NULL THEN 'bad_body' WHEN NOT parsed THEN 'bad_reply' ELSE 'ok' END AS outcome,
           count(*) AS calls
    FROM {{calls}} GROUP BY ALL)
