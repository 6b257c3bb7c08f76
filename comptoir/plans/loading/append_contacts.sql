SELECT * FROM contact
