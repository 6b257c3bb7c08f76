SELECT message, count(*) AS topic_copies FROM contact_texts GROUP BY message
