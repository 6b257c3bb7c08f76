WITH levels AS (
    SELECT magasin_id, produit_id, arg_max(niveau_stock, event_time) AS niveau_stock
    FROM shelf_levels
    WHERE event_time < '2024-04-01'
    GROUP BY ALL
), recent AS (
    FROM sale_lines WHERE quantite > 0 AND date_achat::DATE BETWEEN '2024-03-04' AND '2024-03-31'
)
SELECT magasin_id, produit_id, niveau_stock, coalesce(sum(quantite), 0)::BIGINT AS units_28d,
       niveau_stock * 28 / nullif(units_28d, 0) AS days_of_cover,
       greatest((units_28d + 3) // 4 - niveau_stock, 0) AS reorder_units
FROM levels LEFT JOIN recent USING (magasin_id, produit_id)
GROUP BY magasin_id, produit_id, niveau_stock
