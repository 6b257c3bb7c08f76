WITH by_topic AS (
    SELECT *, if(topic = 'transactions', payload, NULL) AS sale,
           if(topic = 'stock-events', payload, NULL) AS stock,
           if(topic = 'frequentation-events', payload, NULL) AS footfall
    FROM json_events
)
SELECT message_id, topic, payload IS NOT NULL AS readable, event_time,
       (sale ->> 'client_id')::BIGINT AS client_id,
       (coalesce(sale, stock) ->> 'magasin_id')::BIGINT AS magasin_id,
       (stock ->> 'produit_id')::BIGINT AS produit_id,
       coalesce(stock ->> 'capteur_id', footfall ->> 'camera_id')::BIGINT AS device_id,
       (sale ->> 'montant_total')::DECIMAL(18, 2) AS montant_total,
       if(json_type(sale, '$.details') = 'ARRAY', json_array_length(sale, '$.details'), NULL)::INT
           AS line_count,
       coalesce(stock ->> 'niveau_stock', footfall ->> 'nombre_clients')::INT AS reading_value,
       (payload ->> '$.metadata.timestamp')::DECIMAL(16, 6) AS epoch_seconds,
       value_bytes
FROM by_topic
