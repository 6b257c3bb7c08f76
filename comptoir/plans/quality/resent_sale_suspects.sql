SELECT sale_id, first_value(sale_id) OVER arrivals AS first_sale_id, count(*) OVER twins AS copies,
       epoch_us(received_at - min(received_at) OVER twins) / 1e6 AS delay_seconds, montant_total
FROM vente
WHERE date_achat IS NOT NULL
WINDOW twins AS (
           PARTITION BY client_id, magasin_id, date_achat, montant_total, mode_paiement, details),
       arrivals AS (twins ORDER BY received_at, sale_id)
QUALIFY row_number() OVER arrivals > 1
