WITH copies AS (
    SELECT client_id, email, name, count(*) FILTER (expected) AS expected_copies,
           count(*) FILTER (NOT expected) AS actual_copies
    FROM (
        SELECT client_id, email, nom AS name, true AS expected FROM client
        UNION ALL SELECT client_id, email, name, false FROM contact
    )
    GROUP BY ALL
)
SELECT client_id, email, name, if(actual_copies < expected_copies, 'missing', 'extra') AS side,
       expected_copies, actual_copies
FROM copies
WHERE expected_copies <> actual_copies
