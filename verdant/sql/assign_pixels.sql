SELECT * FROM zone
