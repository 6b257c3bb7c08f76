SELECT CASE WHEN date_naissance <= DATE '2024-03-31'
            THEN (20240331 - strftime(date_naissance, '%Y%m%d')::INT) // 100000 * 10
       END AS age_decade,
       sexe, count(*) AS customers
FROM client
GROUP BY ALL
