SELECT h.tile, h.cell_idx
FROM hex_cells h JOIN tile_transform t USING (tile)
WHERE h.center_x BETWEEN least(t.c, t.c + t.a * t.width) - 5000 AND greatest(t.c, t.c + t.a * t.width) + 5000
  AND h.center_y BETWEEN least(t.f, t.f + t.e * t.height) - 5000 AND greatest(t.f, t.f + t.e * t.height) + 5000
