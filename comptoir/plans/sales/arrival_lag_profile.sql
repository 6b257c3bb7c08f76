WITH lags(table_name, id, micros) AS (
    SELECT 'vente', sale_id, epoch_us(received_at - date_achat) FROM vente
    UNION SELECT 'releve_stock', reading_id, epoch_us(received_at - event_time) FROM releve_stock
    UNION SELECT 'frequentation', reading_id, epoch_us(received_at - event_time) FROM frequentation
)
SELECT table_name,
       CASE WHEN micros IS NULL THEN 'unknown'
            WHEN micros < 0 THEN 'early'
            WHEN micros <= 60_000_000 THEN 'minute'
            WHEN micros <= 600_000_000 THEN 'ten_minutes'
            WHEN micros <= 3_600_000_000 THEN 'hour'
            WHEN micros <= 86_400_000_000 THEN 'day'
            ELSE 'later'
       END AS band,
       count(*) AS events, count(*) / sum(count(*)) OVER (PARTITION BY table_name) AS share
FROM lags
GROUP BY table_name, band
