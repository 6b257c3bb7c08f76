WITH timely AS (
    FROM releve_stock
    WHERE magasin_id IS NOT NULL AND produit_id IS NOT NULL AND niveau_stock BETWEEN 0 AND 100
      AND received_at BETWEEN event_time AND event_time + INTERVAL 10 MINUTE
    QUALIFY row_number() OVER (
        PARTITION BY magasin_id, produit_id, event_time ORDER BY reading_id DESC
    ) = 1
)
SELECT reading_id, magasin_id, produit_id, event_time, niveau_stock,
       lag(niveau_stock) OVER (PARTITION BY magasin_id, produit_id ORDER BY event_time)
           AS previous_level
FROM timely
QUALIFY niveau_stock < 10 AND coalesce(previous_level >= 10, true)
