WITH archive AS (
    SELECT doc_id, words, len(words) / avg(len(words)) OVER () AS relative_length, count(*) OVER () AS total
    FROM {{worded}}
), occurrences AS (
    SELECT doc_id, word, relative_length, total, count(*) AS repeats, count(*) OVER (PARTITION BY word) AS holders
    FROM (SELECT *, unnest(words) AS word FROM archive) GROUP BY doc_id, word, relative_length, total
), searches AS (
    SELECT search_text, unnest(string_split(search_text, ' ')) AS word
    FROM (VALUES ('drago rame'), ('trappola veleno'), ('fuga ponte crollato')) AS asked(search_text)
), scores AS (
    SELECT search_text, doc_id,
           sum(ln(1 + (total - holders + 0.5) / (holders + 0.5))
               * 2.2 * repeats / (repeats + 1.2 * (0.25 + 0.75 * relative_length))) AS score
    FROM occurrences JOIN searches USING (word) GROUP BY ALL
)
SELECT search_text,
       (row_number() OVER (PARTITION BY search_text ORDER BY round(score, 9) DESC, doc_id))::INTEGER AS hit_no,
       doc_id, score
FROM scores QUALIFY hit_no <= 100
