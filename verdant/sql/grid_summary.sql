SELECT p.tile, p.positions, p.assigned_pct, coalesce(s.in_tile_cells, 0) AS in_tile_cells,
       coalesce(s.land_cells, 0) AS land_cells, s.min_pixels, s.p25_pixels, s.p50_pixels, s.p75_pixels, s.max_pixels
FROM (SELECT tile, count(*) AS positions, 100.0 * count(cell_idx) / count(*) AS assigned_pct FROM zone GROUP BY tile) p
LEFT JOIN (
  SELECT h.tile, count(*) AS in_tile_cells, count(*) FILTER (WHERE coalesce(c.water_pct, 100) < 90) AS land_cells,
         min(c.pixels_in_tile)::DOUBLE AS min_pixels, quantile_cont(c.pixels_in_tile::DOUBLE, 0.25) AS p25_pixels,
         quantile_cont(c.pixels_in_tile::DOUBLE, 0.5) AS p50_pixels,
         quantile_cont(c.pixels_in_tile::DOUBLE, 0.75) AS p75_pixels, max(c.pixels_in_tile)::DOUBLE AS max_pixels
  FROM cells_table c JOIN hex_cells h USING (cell_idx) WHERE c.pixels_in_tile > 0 GROUP BY h.tile) s USING (tile)
