-- One row per element of a basket.
SELECT * EXCLUDE (line), line.produit_id, line.quantite, line.prix_unitaire,
       (line.quantite * line.prix_unitaire::DECIMAL(28, 2))::DECIMAL(38, 2) AS line_amount
FROM (
    SELECT sale_id, client_id, magasin_id, date_achat, received_at,
           generate_subscripts(details, 1)::INT AS line_no, unnest(details) AS line
    FROM vente
)
