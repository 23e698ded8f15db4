SELECT store_name, ts::DATE AS event_date, count(*) AS events FROM {{stored}} GROUP BY ALL
