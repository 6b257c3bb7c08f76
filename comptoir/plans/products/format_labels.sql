SELECT 'produit' AS entity, produit_id AS entity_id,
       CASE WHEN trim(nom, ' ') <> '' THEN array_to_string(list_transform(
           regexp_extract_all(nom, '[^ ]+'), lambda word: upper(word[1]) || lower(word[2:])), ' ')
       END AS label
FROM produit
UNION ALL
SELECT 'magasin', magasin_id,
       CASE WHEN trim(ville, ' ') <> '' THEN 'Magasin ' || upper(ville[1]) || lower(ville[2:]) END
FROM magasin
UNION ALL
SELECT 'capteur', capteur_id,
       'Rayon ' || nullif(regexp_extract(emplacement, '[0-9]+'), '')::HUGEINT
FROM capteur
