SELECT categorie, count(*) AS products, count(*) FILTER (stock > 0) AS in_stock,
       min(prix) AS min_prix, max(prix) AS max_prix,
       coalesce(sum(prix::DECIMAL(28, 2) * stock) FILTER (stock > 0), 0) AS stock_value
FROM produit
GROUP BY categorie
