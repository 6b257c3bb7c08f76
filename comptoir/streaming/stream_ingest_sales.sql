WITH sales AS (
    SELECT message_id, (payload ->> 'client_id')::BIGINT AS client_id,
           (payload ->> 'magasin_id')::BIGINT AS magasin_id, event_time AS date_achat,
           (payload ->> 'montant_total')::DECIMAL(18, 2) AS montant_total,
           payload ->> 'mode_paiement' AS mode_paiement, payload -> '$.details[*]' AS details
    FROM json_events
    WHERE topic = 'transactions'
), lines AS (
    SELECT * EXCLUDE (line), (line ->> 'produit_id')::BIGINT AS produit_id,
           (line ->> 'quantite')::INT AS quantite,
           (line ->> 'prix_unitaire')::DECIMAL(28, 2) AS prix_unitaire
    FROM (SELECT * EXCLUDE (details), unnest(details) AS line FROM sales)
), landed AS (
    SELECT message_id, client_id, magasin_id, date_achat, montant_total, mode_paiement
    FROM lines
    WHERE client_id IS NOT NULL AND magasin_id IS NOT NULL
      AND mode_paiement IN ('CB', 'ESPECE', 'VIREMENT')
    GROUP BY message_id, client_id, magasin_id, date_achat, montant_total, mode_paiement
    HAVING count(*) <= 5 AND count(DISTINCT produit_id) = count(*)
       AND bool_and((quantite BETWEEN 1 AND 3 AND prix_unitaire BETWEEN 5.99 AND 999.99) IS TRUE)
       AND sum(quantite * prix_unitaire) = montant_total
)
SELECT message_id,
       CASE WHEN landed.message_id IS NOT NULL THEN 'landed'
            WHEN sales.date_achat IS NOT NULL THEN 'invalid'
            ELSE 'unreadable'
       END AS status,
       landed.* EXCLUDE (message_id), client.ville AS client_ville, region
FROM sales
LEFT JOIN landed USING (message_id)
LEFT JOIN client ON client.client_id = landed.client_id
LEFT JOIN magasin ON magasin.magasin_id = landed.magasin_id
