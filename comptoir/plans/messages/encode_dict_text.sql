SELECT * FROM contact_texts
