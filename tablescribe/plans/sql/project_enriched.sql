SELECT * FROM {{annotated}}
