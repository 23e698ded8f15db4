WITH RECURSIVE spellings AS MATERIALIZED (
    SELECT campaign, spelling, count(*) AS events, row_number() OVER (ORDER BY count(*) DESC, spelling, campaign) AS id
    FROM {{stored}} WHERE spelling IS NOT NULL GROUP BY campaign, spelling
), links AS MATERIALIZED (
    -- DuckDB's own edit distance counts bytes, so the three kinds of edit are tried at each place.
    SELECT a.id AS one, b.id AS other
    FROM spellings AS a JOIN spellings AS b ON a.campaign IS NOT DISTINCT FROM b.campaign
    WHERE abs(length(a.spelling) - length(b.spelling)) <= 1
      AND list_bool_or(list_transform(range(length(a.spelling) + 1), lambda n:
              left(a.spelling, n) = left(b.spelling, n) AND (
                  substr(a.spelling, n + 2) IN (substr(b.spelling, n + 1), substr(b.spelling, n + 2))
                  OR substr(a.spelling, n + 1) = substr(b.spelling, n + 2))))
), reached AS (
    SELECT id, id AS member FROM spellings
    UNION
    SELECT id, other FROM reached JOIN links ON member = one
)
SELECT own.campaign, own.spelling, own.events, arg_min(kin.spelling, kin.id) AS main_name,
       count(*) AS group_spellings, sum(kin.events)::BIGINT AS group_events
FROM spellings AS own JOIN reached USING (id) JOIN spellings AS kin ON kin.id = member
GROUP BY ALL
