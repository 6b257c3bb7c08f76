SELECT row_number() OVER (ORDER BY received_at DESC, sale_id DESC)::INT AS row_no,
       sale_id, client_id, magasin_id, date_achat, montant_total, mode_paiement, received_at
FROM vente
QUALIFY row_no <= 20
