SELECT magasin_id, nom AS store_name, count(DISTINCT camera_id) AS cameras,
       count(DISTINCT f.camera_id) AS reporting_cameras, count(DISTINCT reading_id) AS readings,
       max(received_at) AS last_received_at
FROM magasin LEFT JOIN camera USING (magasin_id) LEFT JOIN frequentation f USING (camera_id)
GROUP BY ALL
