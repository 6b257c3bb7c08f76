-- Each usable reading of a known camera once, with the camera's store.
SELECT DISTINCT *
FROM frequentation JOIN camera USING (camera_id)
WHERE event_time IS NOT NULL AND nombre_clients BETWEEN 0 AND 15
