SELECT 'produit' AS entity, produit_id AS entity_id, prix FROM produit WHERE stock > 0
UNION ALL SELECT 'client', client_id, NULL FROM client
UNION ALL SELECT 'magasin', magasin_id, NULL FROM magasin
