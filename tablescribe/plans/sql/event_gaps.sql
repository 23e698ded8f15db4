SELECT * FROM {{gaps}}
