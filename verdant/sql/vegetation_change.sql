SELECT * FROM change
