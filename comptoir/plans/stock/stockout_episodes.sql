WITH marked AS (
    SELECT *, count(*) FILTER (niveau_stock > 0) OVER shelf AS run,
           lead(event_time) OVER shelf AS next_time, lead(niveau_stock) OVER shelf AS next_level
    FROM shelf_levels
    WINDOW shelf AS (PARTITION BY magasin_id, produit_id ORDER BY event_time)
)
SELECT magasin_id, produit_id, min(event_time) AS started_at, count(*) AS zero_readings,
       max(next_time) FILTER (next_level > 0) AS ended_at,
       max(next_level) FILTER (next_level > 0) AS refill_level,
       epoch_us(ended_at - started_at) / 1e6 AS duration_seconds
FROM marked
WHERE niveau_stock = 0
GROUP BY magasin_id, produit_id, run
