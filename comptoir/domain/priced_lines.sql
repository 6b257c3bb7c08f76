-- Each receipt line that has a quantity and an in-stock, priced product, once.
SELECT DISTINCT ticket_id, line_no, produit_id, quantite, prix AS prix_unitaire,
       (quantite * prix::DECIMAL(28, 2))::DECIMAL(38, 2) AS line_amount
FROM ticket_ligne JOIN produit USING (produit_id)
WHERE quantite IS NOT NULL AND stock > 0 AND prix IS NOT NULL
