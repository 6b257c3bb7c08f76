WITH sales AS (
    SELECT * REPLACE (
        replace(strftime(date_achat, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS date_achat)
    FROM receipt_sales
)
SELECT ticket_id, 'transactions' AS topic, client_id::VARCHAR AS msg_key,
       concat(
           '{"client_id":', client_id, ',"magasin_id":', magasin_id,
           ',"date_achat":"', date_achat, '","montant_total":', montant_total,
           ',"mode_paiement":', coalesce(to_json(mode_paiement), 'null'), ',"details":[',
           array_to_string(list_transform(details, lambda line: concat(
               '{"produit_id":', line.produit_id, ',"quantite":', line.quantite,
               ',"prix_unitaire":', line.prix_unitaire, '}')), ','),
           '],"metadata":{"source":"transaction-generator","timestamp":', epoch_seconds, '}}'
       ) AS payload,
       magasin_id, mode_paiement, date_achat, epoch_seconds, montant_total,
       array_to_string(list_transform(details, lambda line: line.produit_id), ',') AS produit_ids
FROM sales
