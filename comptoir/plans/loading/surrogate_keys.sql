SELECT (SELECT coalesce(max(client_id), 0) FROM client)
           + row_number() OVER (ORDER BY email NULLS LAST, name NULLS LAST) AS client_id,
       email, name
FROM (
    SELECT DISTINCT email, name
    FROM contact
    WHERE client_id IS NULL AND (email IS NOT NULL OR name IS NOT NULL)
)
