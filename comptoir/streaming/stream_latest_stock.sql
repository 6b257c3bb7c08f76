SELECT magasin_id, produit_id, niveau_stock, event_time, capteur_id, reading_id
FROM shelf_levels
QUALIFY event_time = max(event_time) OVER (PARTITION BY magasin_id, produit_id)
