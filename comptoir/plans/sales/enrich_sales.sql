SELECT sale_id, client_id, magasin_id, date_achat, montant_total,
       c.client_id IS NOT NULL AS client_found, c.nom AS client_nom, sexe, c.ville AS client_ville,
       m.magasin_id IS NOT NULL AS store_found, m.nom AS store_name, m.ville AS store_ville, region
FROM vente LEFT JOIN client c USING (client_id) LEFT JOIN magasin m USING (magasin_id)
