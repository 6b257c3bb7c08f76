WITH revenues AS (
    SELECT produit_id, coalesce(sum(line_amount), 0) AS revenue
    FROM produit LEFT JOIN sale_lines USING (produit_id)
    GROUP BY produit_id
), ranked AS (
    SELECT *, row_number() OVER best_first AS rank_no, sum(revenue) OVER best_first AS so_far,
           sum(greatest(revenue, 0)) OVER () AS total
    FROM revenues
    WINDOW best_first AS (ORDER BY revenue DESC, produit_id)
)
SELECT produit_id, revenue, rank_no,
       CASE WHEN revenue > 0 THEN so_far::DOUBLE / total::DOUBLE END AS cumulative_share,
       CASE WHEN revenue <= 0 THEN 'N'
            WHEN so_far - revenue < 0.8 * total THEN 'A'
            WHEN so_far - revenue < 0.95 * total THEN 'B'
            ELSE 'C'
       END AS abc_class
FROM ranked
