SELECT 'magasin' AS table_name, count(*) AS row_count FROM magasin
UNION ALL SELECT 'produit', count(*) FROM produit
UNION ALL SELECT 'client', count(*) FROM client
UNION ALL SELECT 'capteur', count(*) FROM capteur
UNION ALL SELECT 'camera', count(*) FROM camera
