WITH daily AS (
    SELECT produit_id, date_achat::DATE AS day, prix_unitaire AS price
    FROM sale_lines
    WHERE produit_id IS NOT NULL AND prix_unitaire > 0 AND date_achat IS NOT NULL
    GROUP BY produit_id, day, price
    QUALIFY row_number() OVER (PARTITION BY produit_id, day ORDER BY count(*) DESC, price) = 1
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY produit_id ORDER BY day)
                  - row_number() OVER (PARTITION BY produit_id, price ORDER BY day) AS run
    FROM daily
)
SELECT produit_id, min(day) AS valid_from,
       lead(min(day)) OVER (PARTITION BY produit_id ORDER BY min(day)) AS valid_to,
       price, count(*)::INT AS selling_days
FROM runs
GROUP BY produit_id, price, run
