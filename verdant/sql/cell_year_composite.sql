SELECT * FROM composite
