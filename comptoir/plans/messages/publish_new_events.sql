SELECT topic, source_id,
       CASE WHEN seen_at < '2024-02-01' THEN 1 WHEN seen_at < '2024-03-01' THEN 2 ELSE 3 END AS run_no,
       msg_key, event_time, montant_total, reading_value
FROM (
    SELECT 'transactions' AS topic, ticket_id AS source_id, date_achat AS seen_at,
           client_id::VARCHAR AS msg_key, date_achat AS event_time, montant_total,
           NULL::INT AS reading_value
    FROM receipt_sales
    UNION
    SELECT 'stock-events', reading_id, received_at, NULL, event_time, NULL, niveau_stock
    FROM releve_stock
    UNION
    SELECT 'frequentation-events', reading_id, received_at, NULL, event_time, NULL, nombre_clients
    FROM frequentation
)
WHERE event_time IS NOT NULL
