SELECT magasin_id, isodow(event_time)::INT AS weekday_no, hour(event_time)::INT AS hour_no,
       count(*) AS readings, avg(nombre_clients) AS mean_heads,
       list_sort(list(nombre_clients))[(9 * count(*) + 9) // 10] AS p90_heads,
       max(nombre_clients) AS peak_heads
FROM head_counts
WHERE magasin_id IS NOT NULL
GROUP BY magasin_id, weekday_no, hour_no
