SELECT * FROM {{segments}} WHERE start BETWEEN 0 AND 1e9 AND text <> ''
