SELECT d.scene_id, d.measured_coverage_pct, coalesce(o.observed_cells, 0) AS observed_cells,
       coalesce(e.expected_cells, 0) AS expected_cells
FROM dim_scene d JOIN scene_tiles t USING (scene_id)
LEFT JOIN (SELECT scene_id, count(*) AS observed_cells FROM silver WHERE observed_count > 0 GROUP BY scene_id) o
  USING (scene_id)
LEFT JOIN (SELECT h.tile, count(*) AS expected_cells FROM dim_region r JOIN hex_cells h USING (cell_idx)
           WHERE r.in_tile GROUP BY h.tile) e ON e.tile = t.tile
WHERE d.is_full_tile AND coalesce(o.observed_cells, 0) < 0.9 * coalesce(e.expected_cells, 0)
