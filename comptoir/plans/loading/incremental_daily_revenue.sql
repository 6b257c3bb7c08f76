SELECT date_achat::DATE AS sale_date, magasin_id, count(*) AS sales,
       coalesce(sum(montant_total), 0) AS revenue,
       count(*) FILTER (received_at::DATE > date_achat::DATE) AS late_sales,
       max(received_at) AS last_received_at
FROM vente
WHERE date_achat IS NOT NULL AND magasin_id IS NOT NULL
GROUP BY ALL
