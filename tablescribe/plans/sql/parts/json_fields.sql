-- The members of the JSON object in `source` as a map. Of a repeated key the last value holds.
CASE WHEN {{is_json}} AND regexp_matches(source, '^\s*\{') THEN map_from_entries(list_filter(
    list_zip(json_keys(source), json_extract(source, '$.*')),
    lambda member, place: NOT list_contains(json_keys(source)[place + 1:], member[1])))
END
