WITH refs(link, missing_id) AS (
    SELECT 'vente.client_id', client_id FROM vente ANTI JOIN client USING (client_id)
    UNION ALL
    SELECT 'vente.magasin_id', magasin_id FROM vente ANTI JOIN magasin USING (magasin_id)
    UNION ALL
    SELECT 'vente.details.produit_id', produit_id
    FROM sale_lines ANTI JOIN produit USING (produit_id)
    UNION ALL
    SELECT 'ticket.client_id', client_id FROM ticket ANTI JOIN client USING (client_id)
    UNION ALL
    SELECT 'ticket.magasin_id', magasin_id FROM ticket ANTI JOIN magasin USING (magasin_id)
    UNION ALL
    SELECT 'ticket_ligne.ticket_id', ticket_id FROM ticket_ligne ANTI JOIN ticket USING (ticket_id)
    UNION ALL
    SELECT 'ticket_ligne.produit_id', produit_id
    FROM ticket_ligne ANTI JOIN produit USING (produit_id)
    UNION ALL
    SELECT 'releve_stock.capteur_id', capteur_id
    FROM releve_stock ANTI JOIN capteur USING (capteur_id)
    UNION ALL
    SELECT 'releve_stock.produit_id', produit_id
    FROM releve_stock ANTI JOIN produit USING (produit_id)
    UNION ALL
    SELECT 'releve_stock.magasin_id', magasin_id
    FROM releve_stock ANTI JOIN magasin USING (magasin_id)
    UNION ALL
    SELECT 'frequentation.camera_id', camera_id
    FROM frequentation ANTI JOIN camera USING (camera_id)
    UNION ALL
    SELECT 'camera.magasin_id', magasin_id FROM camera ANTI JOIN magasin USING (magasin_id)
)
SELECT link, missing_id, count(*) AS occurrences FROM refs WHERE missing_id IS NOT NULL GROUP BY ALL
