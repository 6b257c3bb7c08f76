SELECT ticket_id, client_id, magasin_id, date_achat, montant_total, mode_paiement,
       len(details)::INT AS line_count, 'transaction-generator' AS sender, epoch_seconds
FROM receipt_sales
