SELECT row_number() OVER (ORDER BY received_at, sale_id) AS running_count, sale_id, received_at,
       epoch_us(received_at - min(received_at) OVER ()) / 1e6 AS elapsed_seconds,
       running_count / nullif(elapsed_seconds, 0) AS sales_per_second
FROM vente
QUALIFY running_count % 100 = 0
