SELECT * FROM mosaic
