WITH dated AS (
    SELECT *, epoch_us(date_achat - lag(date_achat) OVER by_time) / 1e6 AS gap
    FROM vente
    WHERE date_achat IS NOT NULL
    WINDOW by_time AS (PARTITION BY client_id ORDER BY date_achat)
), stores AS (
    SELECT client_id, magasin_id AS usual_store
    FROM dated
    WHERE magasin_id IS NOT NULL
    GROUP BY client_id, magasin_id
    QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY count(*) DESC, magasin_id) = 1
), categories AS (
    SELECT client_id, categorie AS favourite_category
    FROM sale_lines JOIN produit USING (produit_id)
    WHERE date_achat IS NOT NULL AND categorie IS NOT NULL
    GROUP BY client_id, categorie
    QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY count(*) DESC, categorie) = 1
)
SELECT client_id, count(sale_id) AS sales, coalesce(sum(montant_total), 0) AS spend,
       min(date_achat) AS first_sale, max(date_achat) AS last_sale,
       median(gap) AS median_gap_seconds, usual_store, favourite_category
FROM client
LEFT JOIN dated USING (client_id)
LEFT JOIN stores USING (client_id)
LEFT JOIN categories USING (client_id)
GROUP BY ALL
