SELECT time_bucket(INTERVAL 30 MINUTE, ts) AS bucket, party_risk, count(*) AS events FROM {{stored}} GROUP BY ALL
