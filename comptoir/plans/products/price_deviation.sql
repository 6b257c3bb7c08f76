SELECT produit_id, prix,
       count(*) FILTER (prix_unitaire < prix) AS lines_below,
       count(*) FILTER (prix_unitaire = prix) AS lines_equal,
       count(*) FILTER (prix_unitaire > prix) AS lines_above,
       sum(quantite * greatest(prix - prix_unitaire, 0)::DECIMAL(28, 2)) AS markdown,
       sum(quantite * greatest(prix_unitaire - prix, 0)::DECIMAL(28, 2)) AS overcharge
FROM sale_lines JOIN produit USING (produit_id)
WHERE quantite > 0 AND prix_unitaire IS NOT NULL AND prix IS NOT NULL
GROUP BY ALL
