WITH lapsed AS (
    SELECT client_id FROM client WHERE date_inscription < '2023-04-01'
    EXCEPT SELECT client_id FROM vente WHERE date_achat >= '2024-02-01'
    EXCEPT SELECT client_id FROM ticket WHERE date_achat >= '2024-02-01'
), owners AS (
    SELECT 'client' AS table_name, client_id::VARCHAR AS owner FROM client
    UNION ALL SELECT 'contact', client_id::VARCHAR FROM contact
    UNION ALL SELECT 'vente', client_id::VARCHAR FROM vente
    UNION ALL SELECT 'ticket', client_id::VARCHAR FROM ticket
    UNION ALL
    SELECT 'bus_message', CASE
        WHEN topic = 'client-topic'
            THEN regexp_extract(msg_value::VARCHAR, '^\{\\x27client_id\\x27: (-?\d+),', 1)
        WHEN topic = 'transactions'
            THEN if(payload IS NULL, msg_key::VARCHAR, payload ->> 'client_id')
        END
    FROM bus_message LEFT JOIN json_events USING (message_id, topic)
), marked AS (
    SELECT table_name, client_id, client_id IN (FROM lapsed) IS TRUE AS erased
    FROM owners LEFT JOIN client ON client_id::VARCHAR = owner
)
SELECT table_name, client_id, sum(was)::BIGINT AS rows_before, sum(stays)::BIGINT AS rows_after
FROM (
    SELECT table_name, client_id, 1 AS was, if(erased, 0, 1) AS stays FROM marked
    UNION ALL
    SELECT table_name, NULL, 0, 1 FROM marked WHERE erased AND table_name IN ('vente', 'ticket')
)
GROUP BY table_name, client_id
