SELECT * FROM {{fresh_messages}}
