WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY produit_id) AS baskets,
           count(DISTINCT sale_id) OVER () AS total
    FROM basket_items
)
SELECT a.produit_id, b.produit_id AS other_id, count(*) AS together, together / a.total AS support,
       together / a.baskets AS confidence, confidence / (b.baskets / a.total) AS lift
FROM items a JOIN items b ON a.sale_id = b.sale_id AND a.produit_id <> b.produit_id
GROUP BY a.produit_id, b.produit_id, a.baskets, b.baskets, a.total
HAVING together >= 3
