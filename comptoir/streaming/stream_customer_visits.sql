WITH timely AS (
    SELECT *, date_achat - lag(date_achat) OVER by_time > INTERVAL 30 MINUTE AS starts_visit
    FROM vente
    WHERE client_id IS NOT NULL AND magasin_id IS NOT NULL
      AND received_at BETWEEN date_achat AND date_achat + INTERVAL 10 MINUTE
    WINDOW by_time AS (PARTITION BY client_id, magasin_id ORDER BY date_achat)
), numbered AS (
    SELECT *, count(*) FILTER (starts_visit) OVER by_time AS visit
    FROM timely
    WINDOW by_time AS (PARTITION BY client_id, magasin_id ORDER BY date_achat)
)
SELECT client_id, magasin_id, min(date_achat) AS first_sale, max(date_achat) AS last_sale,
       count(*) AS sales, coalesce(sum(montant_total), 0) AS spend
FROM numbered
GROUP BY client_id, magasin_id, visit
