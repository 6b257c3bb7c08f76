WITH daily AS (
    SELECT m.magasin_id, day::DATE AS sale_date, count(sale_id) AS sales,
           coalesce(sum(montant_total), 0) AS revenue
    FROM magasin m
    CROSS JOIN generate_series(DATE '2024-01-01', DATE '2024-03-31', INTERVAL 1 DAY) days(day)
    LEFT JOIN vente v ON v.magasin_id = m.magasin_id AND date_achat::DATE = day::DATE
    GROUP BY ALL
)
SELECT *, sum(revenue) OVER (store ROWS 6 PRECEDING) AS revenue_7d,
       lag(revenue, 7) OVER store AS revenue_week_before,
       sum(revenue) OVER (PARTITION BY magasin_id, month(sale_date) ORDER BY sale_date)
           AS month_to_date
FROM daily
WINDOW store AS (PARTITION BY magasin_id ORDER BY sale_date)
