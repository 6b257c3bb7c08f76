SELECT sale_id, client_id, magasin_id, lag(sale_id) OVER card AS previous_sale_id,
       lag(magasin_id) OVER card AS previous_magasin_id,
       epoch_us(date_achat - lag(date_achat) OVER card) / 1e6 AS gap_seconds
FROM vente
WHERE client_id IS NOT NULL AND magasin_id IS NOT NULL
  AND received_at BETWEEN date_achat AND date_achat + INTERVAL 10 MINUTE
WINDOW card AS (PARTITION BY client_id ORDER BY date_achat, sale_id)
QUALIFY previous_magasin_id <> magasin_id AND gap_seconds <= 600
