-- Whether `source` is strict JSON. DuckDB alone also lets trailing commas, NaN and Infinity pass.
coalesce(json_valid(source) AND NOT regexp_matches(
    regexp_replace(source, '"(\\.|[^"\\])*"', '""', 'g'), '(?i),\s*[}\]]|nan|inf'), false)
