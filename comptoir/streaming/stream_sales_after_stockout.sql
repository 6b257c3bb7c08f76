WITH empty_shelves AS (
    SELECT DISTINCT reading_id, magasin_id, produit_id, event_time
    FROM releve_stock
    WHERE niveau_stock = 0 AND magasin_id IS NOT NULL AND produit_id IS NOT NULL
      AND received_at BETWEEN event_time AND event_time + INTERVAL 10 MINUTE
), sold AS (
    FROM sale_lines
    WHERE quantite > 0 AND received_at BETWEEN date_achat AND date_achat + INTERVAL 10 MINUTE
)
SELECT r.*, count(DISTINCT sale_id) AS sales, coalesce(sum(quantite), 0)::BIGINT AS units
FROM empty_shelves r
LEFT JOIN sold s ON s.magasin_id = r.magasin_id AND s.produit_id = r.produit_id
    AND date_achat > event_time AND date_achat <= event_time + INTERVAL 6 HOUR
GROUP BY ALL
