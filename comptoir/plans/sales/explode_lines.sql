SELECT sale_id, line_no, magasin_id, date_achat, produit_id, quantite, prix_unitaire, line_amount
FROM sale_lines
