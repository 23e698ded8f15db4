SELECT * REPLACE (timezone('UTC', sent_at) AS sent_at), {{json_fields}} AS fields
FROM (SELECT *, try(decode(msg_value)) AS source
      FROM (SELECT topic_partition, msg_offset, msg_key, msg_value, sent_at, count(*) AS deliveries
            FROM raw_messages GROUP BY ALL))
