WITH sent AS (
    SELECT 'vente' AS producer, sale_id AS source_id, client_id, magasin_id, date_achat,
           montant_total, len(details)::INT AS line_count
    FROM vente
    UNION ALL
    SELECT 'ticket', ticket_id, client_id, magasin_id, date_achat, montant_total, len(details)::INT
    FROM receipt_sales
    UNION ALL
    SELECT 'bus_message', message_id, (payload ->> 'client_id')::BIGINT,
           (payload ->> 'magasin_id')::BIGINT, event_time,
           (payload ->> 'montant_total')::DECIMAL(18, 2),
           json_array_length(payload ->> 'details')::INT
    FROM json_events
    WHERE topic = 'transactions'
)
SELECT producer, source_id, if(landed.date_achat IS NULL, 'unreadable', 'landed') AS status,
       landed.* EXCLUDE (producer, source_id)
FROM sent LEFT JOIN (FROM sent WHERE date_achat IS NOT NULL) landed USING (producer, source_id)
