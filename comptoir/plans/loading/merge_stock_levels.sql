WITH candidates AS (
    SELECT magasin_id, produit_id, niveau_stock, event_time, false AS sent, reading_id AS id
    FROM releve_stock
    UNION ALL
    SELECT (payload ->> 'magasin_id')::BIGINT, (payload ->> 'produit_id')::BIGINT,
           (payload ->> 'niveau_stock')::INT, event_time, true, message_id
    FROM json_events
    WHERE topic = 'stock-events' AND (payload ->> 'type') = 'stock_update'
)
SELECT magasin_id, produit_id, niveau_stock, event_time,
       CASE WHEN bool_and(sent) OVER (PARTITION BY magasin_id, produit_id) THEN 'inserted'
            WHEN sent THEN 'updated'
            ELSE 'kept'
       END AS outcome
FROM candidates
WHERE magasin_id IS NOT NULL AND produit_id IS NOT NULL AND event_time IS NOT NULL
  AND niveau_stock BETWEEN 0 AND 100
QUALIFY row_number() OVER (
    PARTITION BY magasin_id, produit_id ORDER BY event_time DESC, sent DESC, id DESC
) = 1
