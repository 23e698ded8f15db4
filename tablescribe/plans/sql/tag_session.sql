SELECT * FROM {{tagged}}
