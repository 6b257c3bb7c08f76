SELECT magasin_id, mode_paiement, nom AS store_name, count(*) AS sales, sum(units)::BIGINT AS units,
       sum(montant_total) AS revenue
FROM receipt_sales JOIN magasin USING (magasin_id)
GROUP BY ALL
