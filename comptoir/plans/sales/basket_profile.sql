SELECT coalesce(len(details), 0)::INT AS basket_size, count(*) AS sales,
       coalesce(sum(list_sum(list_transform(details, lambda line: line.quantite))), 0)::BIGINT
           AS units,
       coalesce(sum(montant_total), 0) AS revenue, avg(montant_total)::DOUBLE AS mean_total
FROM vente
GROUP BY basket_size
