SELECT DISTINCT a.cell_idx, b.cell_idx AS neighbour_idx
FROM hex_cells a JOIN hex_cells b ON a.tile = b.tile AND a.cell_idx <> b.cell_idx
 AND ((b.q - a.q, b.r - a.r) IN ((1, 0), (-1, 0), (0, 1), (0, -1), (1, -1), (-1, 1)))
