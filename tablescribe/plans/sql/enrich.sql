SELECT * FROM {{annotated}} WHERE status <> 'dropped'
