WITH asked AS (
    SELECT *, regexp_extract(raw_text, '[0-9]+') AS digits,
           CASE WHEN length(digits) BETWEEN 1 AND 9 THEN digits::INTEGER END AS spoken,
           CASE WHEN NOT is_fallback THEN 'untouched' WHEN raw_text IS NULL OR length(raw_text) > 200 THEN 'still_failed'
                WHEN digits = '' THEN 'deleted' ELSE 'repaired' END AS outcome
    FROM {{stored}}
)
SELECT doc_id, outcome, ts, roll, party_risk, dm_hint FROM asked WHERE outcome IN ('untouched', 'still_failed')
UNION ALL
SELECT doc_id, outcome, ts, spoken, CASE WHEN spoken < 10 THEN 'high' WHEN spoken < 15 THEN 'medium' ELSE 'low' END, ''
FROM asked WHERE outcome = 'repaired'
