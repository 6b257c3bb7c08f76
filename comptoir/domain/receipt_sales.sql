-- The tickets that become sales.
SELECT ticket_id, client_id, magasin_id, date_achat, mode_paiement,
       sum(quantite)::BIGINT AS units,
       try_cast(sum(line_amount) AS DECIMAL(18, 2)) AS montant_total,
       list(struct_pack(produit_id, quantite, prix_unitaire) ORDER BY line_no) AS details,
       (epoch_us(date_achat) * 0.000001)::DECIMAL(16, 6) AS epoch_seconds
FROM ticket
JOIN priced_lines USING (ticket_id)
WHERE date_achat IS NOT NULL
  AND client_id IN (SELECT client_id FROM client)
  AND magasin_id IN (SELECT magasin_id FROM magasin)
GROUP BY ticket_id, client_id, magasin_id, date_achat, mode_paiement
HAVING montant_total IS NOT NULL
