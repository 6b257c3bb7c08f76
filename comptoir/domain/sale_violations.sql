-- Each rule that each sale breaks.
WITH baskets AS (
    SELECT sale_id,
           bool_or(produit_id IS NULL) AS no_product,
           count(produit_id) > count(DISTINCT produit_id) AS repeats,
           bool_or(quantite IS NULL OR quantite NOT BETWEEN 1 AND 3) AS bad_quantity,
           bool_or(prix_unitaire IS NULL OR prix_unitaire NOT BETWEEN 5.99 AND 999.99) AS bad_price,
           bool_or(line_amount IS NULL) AS unpriced,
           sum(line_amount) AS lines_total
    FROM sale_lines
    GROUP BY sale_id
), checked AS (
    SELECT sale_id, unnest([
        if(client_id IS NULL, 'client', NULL),
        if(magasin_id IS NULL, 'store', NULL),
        if(date_achat IS NULL, 'time', NULL),
        if(mode_paiement IN ('CB', 'ESPECE', 'VIREMENT'), NULL, 'payment'),
        if(len(details) BETWEEN 1 AND 5, NULL, 'line_count'),
        if(no_product, 'product', NULL),
        if(repeats, 'repeated_product', NULL),
        if(bad_quantity, 'quantity', NULL),
        if(bad_price, 'price', NULL),
        if(details IS NULL OR unpriced OR montant_total IS DISTINCT FROM coalesce(lines_total, 0),
           'total', NULL)
    ]) AS rule_name
    FROM vente LEFT JOIN baskets USING (sale_id)
)
SELECT * FROM checked WHERE rule_name IS NOT NULL
