SELECT 'client' AS entity, client_id AS entity_id FROM client
UNION ALL SELECT 'magasin', magasin_id FROM magasin
