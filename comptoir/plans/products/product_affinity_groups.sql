WITH RECURSIVE items AS (
    SELECT *, count(*) OVER (PARTITION BY produit_id) AS baskets
    FROM basket_items SEMI JOIN produit USING (produit_id)
), links(a, b) AS (
    SELECT p.produit_id, q.produit_id
    FROM items p JOIN items q ON p.sale_id = q.sale_id AND p.produit_id <> q.produit_id
    GROUP BY p.produit_id, q.produit_id, p.baskets, q.baskets
    HAVING count(*) >= 3 AND 10 * count(*) >= p.baskets + q.baskets - count(*)
), reach(produit_id, other) AS (
    SELECT produit_id, produit_id FROM produit
    UNION
    SELECT produit_id, b FROM reach JOIN links ON a = other
)
SELECT produit_id, min(other) AS group_id, count(*) AS group_size,
       (SELECT count(*) FROM links WHERE a = produit_id) AS links
FROM reach
GROUP BY produit_id
