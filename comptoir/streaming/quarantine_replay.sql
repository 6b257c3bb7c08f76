WITH lines AS (
    SELECT message_id, (line ->> 'produit_id')::BIGINT AS produit_id,
           (line ->> 'quantite')::INT AS quantite, (line ->> 'prix_unitaire')::DECIMAL(28, 2) AS price
    FROM (SELECT message_id, unnest(payload -> '$.details[*]') AS line
          FROM json_events WHERE topic = 'transactions')
), baskets AS (
    SELECT message_id, sum(quantite * price) AS lines_total,
           bool_and((produit_id IS NOT NULL AND quantite > 0 AND price BETWEEN 5.99 AND 999.99)
                    IS TRUE) AS sound_lines,
           count(*) <= 5 AND count(DISTINCT produit_id) = count(*) AND max(quantite) <= 3 AS usual
    FROM lines
    GROUP BY message_id
), events AS (
    SELECT *, payload ->> 'mode_paiement' AS payment, payload ->> 'type' AS tag,
           if(topic = 'transactions', payload ->> 'montant_total', NULL)::DECIMAL(18, 2) AS total,
           CASE topic WHEN 'stock-events' THEN payload ->> 'niveau_stock'
                      WHEN 'frequentation-events' THEN payload ->> 'nombre_clients'
           END::INT AS reading
    FROM json_events LEFT JOIN baskets USING (message_id)
), judged AS (
    SELECT *,
           CASE topic
               WHEN 'transactions' THEN sound_lines AND lines_total = total
                   AND payment IN ('CB', 'ESPECE', 'VIREMENT', 'CHEQUE')
                   AND ((payload ->> 'client_id') || (payload ->> 'magasin_id')) IS NOT NULL
               WHEN 'stock-events' THEN tag = 'stock_update' AND reading BETWEEN 0 AND 255
                   AND ((payload ->> 'capteur_id') || (payload ->> 'produit_id')
                        || (payload ->> 'magasin_id')) IS NOT NULL
               ELSE tag = 'frequentation' AND reading BETWEEN 0 AND 50
                   AND (payload ->> 'camera_id') IS NOT NULL
           END IS TRUE AS lands,
           CASE topic WHEN 'transactions' THEN usual AND payment <> 'CHEQUE'
                      WHEN 'stock-events' THEN reading <= 100
                      ELSE reading <= 15
           END AS within_first_limits
    FROM events
)
SELECT message_id, topic,
       CASE WHEN lands THEN 'recovered' WHEN payload IS NULL THEN 'unreadable' ELSE 'invalid' END
           AS status,
       lands::BIGINT AS landed_copies, if(lands, event_time, NULL) AS event_time,
       if(lands, total, NULL) AS montant_total, if(lands, reading, NULL) AS reading_value
FROM judged
WHERE NOT (lands AND within_first_limits)
