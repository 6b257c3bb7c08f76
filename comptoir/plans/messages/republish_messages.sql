SELECT topic, count(*) AS messages, count(msg_key) AS keyed_messages,
       coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes
FROM (SELECT DISTINCT * FROM bus_message)
WHERE topic IN ('transactions', 'stock-events', 'frequentation-events', 'client-topic')
GROUP BY topic
