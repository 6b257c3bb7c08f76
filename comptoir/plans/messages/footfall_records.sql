SELECT DISTINCT * EXCLUDE (received_at), 'frequentation' AS event_type, 'camera-sensor' AS sender,
       (epoch_us(event_time) * 0.000001)::DECIMAL(16, 6) AS epoch_seconds
FROM frequentation
WHERE event_time IS NOT NULL
