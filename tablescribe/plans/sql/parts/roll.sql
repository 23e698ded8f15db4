-- The `roll` among `fields`: a number or a string of digits, truncated.
CASE WHEN regexp_full_match(fields['roll']::VARCHAR, '"[0-9]+"|-?[0-9].*')
    THEN try_cast(trunc(try_cast(fields['roll'] ->> '$' AS DOUBLE)) AS INTEGER)
END
