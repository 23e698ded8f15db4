SELECT * FROM {{fresh_openings}}
