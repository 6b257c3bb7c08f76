WITH totals AS (
    SELECT magasin_id, date_trunc('month', date_achat)::DATE AS sale_month, produit_id,
           sum(quantite)::BIGINT AS units, sum(line_amount) AS revenue
    FROM sale_lines
    WHERE magasin_id IS NOT NULL AND date_achat IS NOT NULL AND produit_id IS NOT NULL
      AND line_amount IS NOT NULL
    GROUP BY ALL
)
SELECT magasin_id, sale_month,
       row_number() OVER (
           PARTITION BY magasin_id, sale_month ORDER BY revenue DESC, produit_id
       )::INT AS rank_no,
       produit_id, nom AS product_name, units, revenue
FROM totals LEFT JOIN produit USING (produit_id)
QUALIFY rank_no <= 10
