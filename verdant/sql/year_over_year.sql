SELECT * FROM yoy
