WITH parsed AS (
    SELECT message_id, received_at, regexp_extract(
        try(decode(msg_value)),
        $$^\{'client_id': (-?\d+), 'email': (None|'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"), $$
            || $$'name': (None|'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*")\}$$ || '$',
        ['id', 'email', 'name']) AS fields
    FROM bus_message
    WHERE topic = 'client-topic'
), winners AS (
    SELECT message_id, try_cast(fields.id AS BIGINT) AS client_id,
           list_transform([fields.email, fields.name], lambda literal: CASE WHEN literal <> 'None'
               THEN coalesce(array_to_string(list_transform(
                   regexp_extract_all(literal[2:-2], '\\x..|\\u....|\\U........|\\.|[^\\]+'),
                   lambda piece: CASE
                       WHEN piece[1] <> '\' THEN piece
                       WHEN piece[2] IN ('x', 'u', 'U') THEN chr(('0x' || piece[3:])::INT)
                       ELSE translate(piece[2], 'tnr', chr(9) || chr(10) || chr(13))
                   END), ''), '')
           END) AS texts
    FROM parsed
    WHERE client_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY client_id ORDER BY received_at DESC, message_id DESC
    ) = 1
)
SELECT client_id,
       if(message_id IS NULL, client.email, texts[1]) AS email,
       if(message_id IS NULL, nom, texts[2]) AS name,
       CASE WHEN client.client_id IS NULL THEN 'inserted'
            WHEN message_id IS NULL THEN 'unchanged'
            WHEN texts[1] IS DISTINCT FROM client.email OR texts[2] IS DISTINCT FROM nom
                THEN 'updated'
            ELSE 'unchanged'
       END AS outcome,
       message_id
FROM client FULL JOIN winners USING (client_id)
