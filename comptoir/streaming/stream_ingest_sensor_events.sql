WITH landed AS (
    SELECT message_id, (payload ->> 'capteur_id')::BIGINT AS device_id,
           (payload ->> 'magasin_id')::BIGINT AS magasin_id,
           (payload ->> 'produit_id')::BIGINT AS produit_id,
           (payload ->> 'niveau_stock')::INT AS reading_value, event_time
    FROM json_events
    WHERE topic = 'stock-events' AND (payload ->> 'type') = 'stock_update'
      AND device_id IS NOT NULL AND magasin_id IS NOT NULL AND produit_id IS NOT NULL
      AND reading_value BETWEEN 0 AND 100
    UNION ALL
    SELECT message_id, (payload ->> 'camera_id')::BIGINT AS device_id, magasin_id, NULL,
           (payload ->> 'nombre_clients')::INT AS reading_value, event_time
    FROM json_events LEFT JOIN camera ON camera_id = try_cast(payload ->> 'camera_id' AS BIGINT)
    WHERE topic = 'frequentation-events' AND (payload ->> 'type') = 'frequentation'
      AND device_id IS NOT NULL AND reading_value BETWEEN 0 AND 15
)
SELECT message_id, topic,
       CASE WHEN landed.message_id IS NOT NULL THEN 'landed'
            WHEN payload IS NOT NULL THEN 'invalid'
            ELSE 'unreadable'
       END AS status,
       landed.* EXCLUDE (message_id)
FROM json_events LEFT JOIN landed USING (message_id)
WHERE topic <> 'transactions'
