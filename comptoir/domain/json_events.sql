-- Each message of the JSON topics once. payload and event_time are null unless it is readable.
WITH texts AS (
    SELECT DISTINCT message_id, topic, octet_length(msg_value) AS value_bytes,
           try(decode(msg_value)) AS body
    FROM bus_message
    WHERE topic IN ('transactions', 'stock-events', 'frequentation-events')
), parsed AS (
    SELECT *, CASE WHEN json_valid(body) THEN body END AS doc,
           doc ->> if(topic = 'transactions', '$.date_achat', '$.timestamp') AS time_text
    FROM texts
), top_fields(topic, path, kind) AS (
    VALUES ('transactions', '$.client_id', 'id'), ('transactions', '$.magasin_id', 'id'),
           ('transactions', '$.montant_total', 'number'), ('transactions', '$.details', 'ARRAY'),
           ('transactions', '$.mode_paiement', 'VARCHAR'),
           ('stock-events', '$.type', 'VARCHAR'), ('stock-events', '$.capteur_id', 'id'),
           ('stock-events', '$.produit_id', 'id'), ('stock-events', '$.magasin_id', 'id'),
           ('stock-events', '$.niveau_stock', 'count'),
           ('frequentation-events', '$.type', 'VARCHAR'),
           ('frequentation-events', '$.camera_id', 'id'),
           ('frequentation-events', '$.nombre_clients', 'count')
), fields AS (
    SELECT message_id, doc, path, kind FROM parsed JOIN top_fields USING (topic)
    UNION ALL
    SELECT message_id, doc, '$.metadata' || path, kind
    FROM parsed,
         (VALUES ('', 'OBJECT'), ('.source', 'VARCHAR'), ('.timestamp', 'number')) f(path, kind)
    UNION ALL
    SELECT message_id, doc, '$.details[' || n || ']' || path, kind
    FROM (SELECT *, unnest(range(json_array_length(doc, '$.details')::BIGINT)) AS n
          FROM parsed WHERE topic = 'transactions'),
         (VALUES ('', 'OBJECT'), ('.produit_id', 'id'), ('.quantite', 'count'),
                 ('.prix_unitaire', 'number')) f(path, kind)
), mistyped AS (
    SELECT DISTINCT message_id
    FROM (SELECT *, json_type(doc, path) AS found, doc ->> path AS raw FROM fields)
    WHERE found <> 'NULL' AND NOT CASE kind
        WHEN 'id' THEN found IN ('BIGINT', 'UBIGINT') AND try_cast(raw AS BIGINT) IS NOT NULL
        WHEN 'count' THEN found IN ('BIGINT', 'UBIGINT') AND try_cast(raw AS INT) IS NOT NULL
        WHEN 'number' THEN found IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        ELSE found = kind
    END
)
SELECT message_id, topic, value_bytes,
       CASE WHEN mistyped.message_id IS NULL
             AND regexp_full_match(
                 time_text, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
            THEN try_cast(time_text AS TIMESTAMP)
       END AS event_time,
       CASE WHEN event_time IS NOT NULL THEN doc END AS payload
FROM parsed LEFT JOIN mistyped USING (message_id)
