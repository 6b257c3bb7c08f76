SELECT ticket_id, count(*)::INT AS line_count,
       string_agg(produit_id, ',' ORDER BY line_no) AS produit_ids,
       string_agg(quantite, ',' ORDER BY line_no) AS quantities,
       string_agg(prix_unitaire, ',' ORDER BY line_no) AS prices
FROM priced_lines
GROUP BY ticket_id
