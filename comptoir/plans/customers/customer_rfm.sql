WITH buyers AS (
    SELECT client_id, (DATE '2024-04-01' - max(date_achat)::DATE)::INT AS recency_days,
           count(*) AS sales, coalesce(sum(montant_total), 0) AS spend
    FROM vente
    WHERE client_id IS NOT NULL AND date_achat < '2024-04-01'
    GROUP BY client_id
)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY sales) - 1) // count(*) OVER ())::INT AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER ())::INT AS m_score
FROM buyers
