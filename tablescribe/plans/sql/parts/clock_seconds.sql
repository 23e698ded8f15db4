-- The seconds of `clock`.
CASE WHEN regexp_full_match(clock, '[0-9]{1,9}(:[0-9]{1,9}){0,2}')
    THEN list_reduce(string_split(clock, ':')::BIGINT[], lambda so_far, part: so_far * 60 + part)
END
