SELECT * FROM cells_table
