SELECT magasin_id, date_trunc('hour', event_time) AS window_start, count(*) AS readings,
       sum(nombre_clients)::BIGINT AS head_count, max(nombre_clients) AS peak_heads
FROM head_counts
WHERE magasin_id IS NOT NULL
  AND received_at >= event_time AND received_at < window_start + INTERVAL 70 MINUTE
GROUP BY magasin_id, window_start
