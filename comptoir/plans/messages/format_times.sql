SELECT sale_id, replace(strftime(date_achat, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS time_text,
       (epoch_us(date_achat) * 0.000001)::DECIMAL(16, 6) AS epoch_seconds
FROM vente
