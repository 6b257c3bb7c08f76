WITH steps AS (
    SELECT magasin_id, produit_id, lag(event_time) OVER shelf AS from_time, event_time AS to_time,
           lag(niveau_stock) OVER shelf AS from_level, niveau_stock AS to_level
    FROM shelf_levels
    WINDOW shelf AS (PARTITION BY magasin_id, produit_id ORDER BY event_time)
    QUALIFY from_time IS NOT NULL
)
SELECT s.*, coalesce(sum(quantite), 0)::BIGINT AS units_sold,
       to_level - from_level + units_sold AS unexplained
FROM steps s
LEFT JOIN sale_lines l ON l.magasin_id = s.magasin_id AND l.produit_id = s.produit_id
    AND date_achat > from_time AND date_achat <= to_time
GROUP BY s.magasin_id, s.produit_id, from_time, to_time, from_level, to_level
