WITH named AS (
    SELECT *, count(*) OVER (PARTITION BY capteur_id, magasin_id) AS times
    FROM (SELECT DISTINCT reading_id, capteur_id, magasin_id FROM releve_stock)
    WHERE magasin_id IS NOT NULL
), placed AS (
    SELECT *, first_value(magasin_id) OVER (
        PARTITION BY capteur_id ORDER BY times DESC, magasin_id
    ) AS home
    FROM named
)
SELECT capteur_id, type_capteur, home AS magasin_id, count(DISTINCT placed.magasin_id) AS stores,
       count(reading_id) AS readings, count(*) FILTER (placed.magasin_id <> home) AS stray_readings
FROM capteur LEFT JOIN placed USING (capteur_id)
GROUP BY capteur_id, type_capteur, home
