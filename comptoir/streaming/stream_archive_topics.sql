SELECT topic, received_at::DATE AS arrival_date, count(*) AS messages,
       coalesce(sum(octet_length(msg_key)), 0)::BIGINT AS key_bytes,
       coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes,
       min(message_id) AS min_message_id, max(message_id) AS max_message_id
FROM (SELECT DISTINCT * FROM bus_message)
GROUP BY ALL
