SELECT cell_idx, cell_id, rank() OVER (ORDER BY cell_id COLLATE "binary") - 1 AS dense_idx FROM hex_cells
