SELECT (row_number() OVER (ORDER BY dropped DESC, phrase))::INTEGER AS phrase_no, *, dropped / messages AS drop_share
FROM (
    SELECT lower(trim(text, {{white_space}})) AS phrase, count(*) AS messages, count(*) FILTER (NOT keep) AS dropped
    FROM {{answered}} WHERE parsed GROUP BY ALL)
WHERE phrase <> '' AND dropped > 0
QUALIFY phrase_no <= 100
