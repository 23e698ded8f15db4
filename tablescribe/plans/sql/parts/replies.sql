WITH bodies AS (
    SELECT * EXCLUDE (source), {{json_fields}} AS members
    FROM (SELECT *, CASE WHEN http_status = 200 THEN body END AS source FROM {{responses}})
), blocks AS (
    SELECT * EXCLUDE (source), {{json_fields}} AS block
    FROM (SELECT *, (members['content'] -> '$[0]')::VARCHAR AS source FROM bodies)
)
SELECT * EXCLUDE (members, block), members['usage'] AS billed,
       CASE WHEN json_type(block['text']) = 'VARCHAR' THEN trim(block['text'] ->> '$', {{white_space}}) END AS reply
FROM blocks
