SELECT DISTINCT * EXCLUDE (received_at), 'stock_update' AS event_type, 'stock-sensor' AS sender,
       (epoch_us(event_time) * 0.000001)::DECIMAL(16, 6) AS epoch_seconds
FROM releve_stock
WHERE event_time IS NOT NULL
