SELECT * FROM context
