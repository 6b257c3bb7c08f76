WITH checked(table_name, sound) AS (
    SELECT 'magasin', true FROM magasin
    UNION ALL
    SELECT 'produit', prix BETWEEN 5.99 AND 999.99 AND stock BETWEEN 0 AND 100
        AND categorie IN ('Électronique', 'Vêtements', 'Alimentation', 'Maison', 'Sport', 'Beauté',
                          'Livres', 'Jouets')
    FROM produit
    UNION ALL
    SELECT 'client', sexe IN ('H', 'F', 'AUTRE')
        AND date_naissance BETWEEN DATE '1943-04-01' AND DATE '2006-03-31'
    FROM client
    UNION ALL
    SELECT 'capteur', regexp_full_match(emplacement, 'Rayon ([1-9]|1[0-9]|20)')
        AND type_capteur IN ('Stock RFID', 'Compteur clients', 'Capteur température',
                             'Détecteur mouvement')
    FROM capteur
    UNION ALL
    SELECT 'camera', magasin_id IN (SELECT magasin_id FROM magasin) FROM camera
)
SELECT table_name, count(checked.table_name) AS rows_read,
       count(*) FILTER (sound) AS rows_loaded, rows_read - rows_loaded AS rows_rejected
FROM (VALUES ('magasin'), ('produit'), ('client'), ('capteur'), ('camera')) names(table_name)
LEFT JOIN checked USING (table_name)
GROUP BY table_name
