WITH activity AS (
    SELECT magasin_id, event_time::DATE AS activity_date, nombre_clients FROM head_counts
    UNION ALL BY NAME
    SELECT magasin_id, date_achat::DATE AS activity_date, sale_id, montant_total
    FROM vente
    WHERE date_achat IS NOT NULL
)
SELECT magasin_id, activity_date, count(nombre_clients) AS readings,
       coalesce(sum(nombre_clients), 0)::BIGINT AS head_count, count(sale_id) AS sales,
       coalesce(sum(montant_total), 0) AS revenue,
       sales / nullif(head_count, 0) AS sales_per_head,
       revenue::DOUBLE / nullif(head_count, 0) AS revenue_per_head
FROM activity SEMI JOIN magasin USING (magasin_id)
GROUP BY magasin_id, activity_date
