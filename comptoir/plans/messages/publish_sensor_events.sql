WITH readings AS (
    SELECT 'stock-events' AS topic, reading_id, 'stock_update' AS event_type,
           'stock-sensor' AS sender, capteur_id AS device_id, produit_id, magasin_id,
           niveau_stock AS reading_value, event_time,
           to_json(struct_pack(capteur_id, produit_id, magasin_id, niveau_stock))::VARCHAR AS fields
    FROM releve_stock
    UNION
    SELECT 'frequentation-events', reading_id, 'frequentation', 'camera-sensor', camera_id, NULL,
           NULL, nombre_clients, event_time,
           to_json(struct_pack(camera_id, nombre_clients))::VARCHAR
    FROM frequentation
), timed AS (
    SELECT *, replace(strftime(event_time, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS time_text,
           (epoch_us(event_time) * 0.000001)::DECIMAL(16, 6) AS epoch_seconds
    FROM readings
    WHERE event_time IS NOT NULL
)
SELECT topic, reading_id, NULL::VARCHAR AS msg_key,
       concat('{"type":"', event_type, '",', fields[2:-2], ',"timestamp":"', time_text,
              '","metadata":{"source":"', sender, '","timestamp":', epoch_seconds, '}}') AS payload,
       event_type, sender, device_id, produit_id, magasin_id, reading_value, time_text,
       epoch_seconds
FROM timed
