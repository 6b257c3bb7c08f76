SELECT produit_id, prix FROM produit WHERE stock > 0
