-- The distinct products of each sale.
SELECT DISTINCT sale_id, produit_id FROM sale_lines WHERE produit_id IS NOT NULL
