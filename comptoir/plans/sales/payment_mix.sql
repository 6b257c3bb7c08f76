SELECT mode_paiement, count(sale_id) AS sales,
       sales / nullif((SELECT count(*) FROM vente), 0) AS share,
       coalesce(expected, 0)::DOUBLE AS expected_share
FROM vente
FULL JOIN (VALUES ('CB', 0.6), ('ESPECE', 0.2), ('VIREMENT', 0.2)) e(mode_paiement, expected)
    USING (mode_paiement)
GROUP BY mode_paiement, expected
