WITH RECURSIVE held(ids, sale_id, baskets, total) AS (
    SELECT [produit_id], sale_id, count(*) OVER (PARTITION BY produit_id),
           count(DISTINCT sale_id) OVER ()
    FROM basket_items
    UNION ALL
    SELECT ids || [produit_id], sale_id, count(*) OVER (PARTITION BY ids, produit_id), total
    FROM held JOIN basket_items USING (sale_id)
    WHERE produit_id > ids[-1] AND baskets >= 10 AND baskets * 2000 >= total
)
SELECT DISTINCT array_to_string(ids, ',') AS produit_ids, len(ids)::INT AS set_size, baskets,
       baskets / total AS support
FROM held
WHERE len(ids) > 1 AND baskets >= 10 AND baskets * 2000 >= total
