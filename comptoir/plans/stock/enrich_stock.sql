SELECT DISTINCT reading_id, capteur_id, produit_id, magasin_id, niveau_stock, event_time,
       type_capteur, emplacement, p.nom AS product_name, categorie, m.nom AS store_name, region
FROM releve_stock
LEFT JOIN capteur USING (capteur_id)
LEFT JOIN produit p USING (produit_id)
LEFT JOIN magasin m USING (magasin_id)
