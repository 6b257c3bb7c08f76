SELECT DISTINCT message_id, (payload ->> 'client_id')::BIGINT AS client_id,
       if(m.msg_key IS NULL, 'missing', 'wrong') AS fault, try(decode(m.msg_key)) AS msg_key
FROM json_events JOIN bus_message m USING (message_id, topic)
WHERE topic = 'transactions' AND payload IS NOT NULL
  AND m.msg_key IS DISTINCT FROM encode(payload ->> 'client_id')
