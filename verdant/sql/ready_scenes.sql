SELECT * FROM ready
