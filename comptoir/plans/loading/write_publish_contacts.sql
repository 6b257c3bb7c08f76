SELECT message, client_id, email, name, count(*) AS table_copies, count(*) AS topic_copies
FROM contact_texts
GROUP BY ALL
