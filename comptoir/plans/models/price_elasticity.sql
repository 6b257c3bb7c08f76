WITH points AS (
    SELECT categorie, ln((100 * prix_unitaire)::BIGINT / (100 * prix)::BIGINT) AS x,
           ln(quantite) AS y
    FROM sale_lines JOIN produit USING (produit_id)
    WHERE quantite > 0 AND prix > 0 AND prix_unitaire BETWEEN prix * 0.5 AND prix * 2
      AND categorie IN ('Électronique', 'Vêtements', 'Alimentation', 'Maison', 'Sport', 'Beauté',
                        'Livres', 'Jouets')
)
SELECT categorie, count(*) AS observations,
       CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS elasticity,
       CASE WHEN min(x) < max(x) THEN regr_intercept(y, x) END AS intercept
FROM points
GROUP BY categorie
