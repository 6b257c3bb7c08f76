SELECT sale_id, 1::BIGINT AS table_copies, 1::BIGINT AS topic_copies, client_id::VARCHAR AS msg_key,
       montant_total AS table_total, montant_total AS topic_total, len(details)::INT AS topic_lines
FROM vente
