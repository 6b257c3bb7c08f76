WITH hearings(device_type, device_id, heard, feed_end) AS (
    SELECT 'capteur', capteur_id, received_at, (SELECT max(received_at) FROM releve_stock)
    FROM capteur LEFT JOIN releve_stock USING (capteur_id)
    UNION
    SELECT 'camera', camera_id, received_at, (SELECT max(received_at) FROM frequentation)
    FROM camera LEFT JOIN frequentation USING (camera_id)
)
SELECT device_type, device_id, heard AS silent_from,
       lead(heard) OVER (PARTITION BY device_type, device_id ORDER BY heard) AS silent_until,
       epoch_us(coalesce(silent_until, feed_end) - heard) / 1e6 AS silent_seconds
FROM hearings
QUALIFY heard IS NULL OR silent_seconds > 86400
