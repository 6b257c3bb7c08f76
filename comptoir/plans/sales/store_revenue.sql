SELECT magasin_id, mode_paiement, nom AS store_name, count(*) AS sales,
       coalesce(sum(montant_total), 0) AS revenue
FROM vente LEFT JOIN magasin USING (magasin_id)
GROUP BY ALL
