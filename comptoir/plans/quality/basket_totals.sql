SELECT sale_id, coalesce(sum(line_amount), 0) AS lines_total
FROM vente LEFT JOIN sale_lines USING (sale_id)
GROUP BY sale_id
