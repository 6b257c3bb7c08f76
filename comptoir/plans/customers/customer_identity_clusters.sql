WITH RECURSIVE people AS (
    SELECT client_id, lower(trim(email, ' ')) AS email, nullif(lower(trim(nom, ' ')), '') AS nom,
           nullif(lower(trim(prenom, ' ')), '') AS prenom, date_naissance
    FROM client
), links(a, b) AS (
    SELECT p.client_id, q.client_id
    FROM people p JOIN people q USING (email)
    WHERE contains(email, '@')
    UNION
    SELECT p.client_id, q.client_id FROM people p JOIN people q USING (nom, prenom, date_naissance)
), reach(client_id, other) AS (
    SELECT client_id, client_id FROM client
    UNION
    SELECT client_id, b FROM reach JOIN links ON a = other
)
SELECT client_id, min(other) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY client_id
