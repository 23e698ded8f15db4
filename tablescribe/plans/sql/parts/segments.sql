SELECT * EXCLUDE (segment), segment.start AS start, segment.text AS heard,
       trim(segment.text, {{white_space}}) AS text
FROM (SELECT * EXCLUDE (segments), unnest(segments) AS segment, generate_subscripts(segments, 1) AS place
      FROM recordings)
