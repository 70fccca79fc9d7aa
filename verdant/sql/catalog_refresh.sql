SELECT * FROM manifest
