-- Each rule that each stock reading or head count breaks.
WITH checked AS (
    SELECT 'releve_stock' AS table_name, reading_id, unnest([
        if(capteur_id IS NULL, 'device', NULL),
        if(event_time IS NULL, 'time', NULL),
        if(produit_id IS NULL, 'product', NULL),
        if(magasin_id IS NULL, 'store', NULL),
        if(niveau_stock BETWEEN 0 AND 100, NULL, 'level')
    ]) AS rule_name
    FROM releve_stock
    UNION
    SELECT 'frequentation', reading_id, unnest([
        if(camera_id IS NULL, 'device', NULL),
        if(event_time IS NULL, 'time', NULL),
        if(nombre_clients BETWEEN 0 AND 15, NULL, 'head_count')
    ])
    FROM frequentation
)
SELECT * FROM checked WHERE rule_name IS NOT NULL
