WITH lines AS (
    SELECT sale_id, quantite, line_amount, region, categorie,
           date_trunc('month', date_achat)::DATE AS sale_month
    FROM sale_lines LEFT JOIN magasin USING (magasin_id) LEFT JOIN produit USING (produit_id)
    WHERE line_amount IS NOT NULL
)
SELECT if(grouping(region) = 0, 'R', '-') || if(grouping(categorie) = 0, 'C', '-')
           || if(grouping(sale_month) = 0, 'M', '-') AS grain,
       region, categorie, sale_month, count(DISTINCT sale_id) AS sales,
       sum(quantite)::BIGINT AS units, sum(line_amount) AS revenue
FROM lines
GROUP BY CUBE (region, categorie, sale_month)
HAVING count(*) > 0
