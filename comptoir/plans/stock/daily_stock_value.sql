WITH closing AS (
    SELECT magasin_id, produit_id, day::DATE AS stock_date,
           arg_max(niveau_stock, event_time) AS level
    FROM shelf_levels
    JOIN generate_series(DATE '2024-01-01', DATE '2024-03-31', INTERVAL 1 DAY) days(day)
        ON event_time::DATE <= day
    GROUP BY ALL
)
SELECT magasin_id, stock_date, count(*) AS shelves, count(*) FILTER (level = 0) AS empty_shelves,
       sum(level)::BIGINT AS units, coalesce(sum(level * prix), 0) AS stock_value
FROM closing LEFT JOIN produit USING (produit_id)
GROUP BY ALL
