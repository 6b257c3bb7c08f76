-- One usable reading per shelf and time.
SELECT *
FROM releve_stock
WHERE magasin_id IS NOT NULL AND produit_id IS NOT NULL AND event_time IS NOT NULL
  AND niveau_stock BETWEEN 0 AND 100
QUALIFY row_number() OVER (
    PARTITION BY magasin_id, produit_id, event_time ORDER BY reading_id DESC
) = 1
