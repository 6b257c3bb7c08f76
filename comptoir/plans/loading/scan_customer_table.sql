SELECT * FROM client
