SELECT date_trunc('hour', date_achat) AS window_start, count(*) AS sales,
       coalesce(sum(montant_total), 0) AS revenue, count(*) / 3600 AS sales_per_second
FROM vente
WHERE received_at >= date_achat AND received_at < window_start + INTERVAL 70 MINUTE
GROUP BY window_start
