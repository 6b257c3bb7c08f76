SELECT sale_id, montant_total, coalesce(sum(line_amount), 0) AS lines_total,
       montant_total - lines_total AS difference,
       (count(line_no) - count(line_amount))::INT AS unpriced_lines
FROM vente LEFT JOIN sale_lines USING (sale_id)
GROUP BY sale_id, montant_total
HAVING montant_total IS DISTINCT FROM lines_total
