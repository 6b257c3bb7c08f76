WITH checked(table_name, row_id, rule_name, holds) AS (
    SELECT 'produit', produit_id, 'category', categorie IN (
        'Électronique', 'Vêtements', 'Alimentation', 'Maison', 'Sport', 'Beauté', 'Livres', 'Jouets'
    )
    FROM produit
    UNION ALL SELECT 'produit', produit_id, 'price', prix BETWEEN 5.99 AND 999.99 FROM produit
    UNION ALL SELECT 'produit', produit_id, 'stock', stock BETWEEN 0 AND 100 FROM produit
    UNION ALL SELECT 'client', client_id, 'sex', sexe IN ('H', 'F', 'AUTRE') FROM client
    UNION ALL
    SELECT 'client', client_id, 'age', date_naissance BETWEEN '1943-04-01' AND '2006-03-31'
    FROM client
    UNION ALL
    SELECT 'client', client_id, 'signup',
           date_inscription::DATE BETWEEN '2022-03-31' AND '2024-03-31'
    FROM client
    UNION ALL
    SELECT 'capteur', capteur_id, 'sensor_type', type_capteur IN (
        'Stock RFID', 'Compteur clients', 'Capteur température', 'Détecteur mouvement')
    FROM capteur
    UNION ALL
    SELECT 'capteur', capteur_id, 'aisle', regexp_full_match(emplacement, 'Rayon ([1-9]|1[0-9]|20)')
    FROM capteur
)
SELECT table_name, row_id, rule_name FROM checked WHERE holds IS NOT TRUE
