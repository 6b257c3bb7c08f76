WITH messages AS (
    SELECT message_id, topic, received_at::DATE AS arrival_date, msg_key,
           coalesce(octet_length(msg_value), 0) AS value_bytes, count(*) AS deliveries
    FROM bus_message
    GROUP BY ALL
), keyed AS (
    SELECT *, count(msg_key) OVER (PARTITION BY topic, arrival_date, msg_key) AS with_this_key
    FROM messages
)
SELECT topic, arrival_date, count(*) AS messages,
       (sum(deliveries) - count(*))::BIGINT AS redeliveries,
       count(*) FILTER (value_bytes = 0) AS empty_values, max(value_bytes) AS max_value_bytes,
       count(DISTINCT msg_key) AS distinct_keys, max(with_this_key) AS top_key_messages
FROM keyed
GROUP BY ALL
