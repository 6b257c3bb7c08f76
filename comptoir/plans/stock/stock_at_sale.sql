SELECT sale_id, line_no, l.magasin_id, l.produit_id, date_achat,
       arg_max(niveau_stock, event_time) AS niveau_stock, max(event_time) AS reading_time
FROM sale_lines l
LEFT JOIN shelf_levels r
    ON r.magasin_id = l.magasin_id AND r.produit_id = l.produit_id AND event_time <= date_achat
GROUP BY ALL
