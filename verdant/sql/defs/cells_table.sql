-- Cells with geometry, positions held and the water share in the tile's clearest ready scene.
SELECT g.cell_idx, g.cell_id, g.lat, g.lon, g.area_km2,
       coalesce(p.pixels_in_tile, 0) AS pixels_in_tile, w.water_pct
FROM cells_geo g
LEFT JOIN (SELECT cell_idx, count(*) AS pixels_in_tile FROM zone WHERE cell_idx IS NOT NULL GROUP BY cell_idx) p
  USING (cell_idx)
LEFT JOIN (
  SELECT z.cell_idx,
         100.0 * count(*) FILTER (WHERE b.value = 6) / nullif(count(*) FILTER (WHERE b.value <> 0), 0) AS water_pct
  FROM block_pixels b
  JOIN (SELECT st.tile, arg_min(r.scene_id, (r.cloud_cover, r.datetime, r.scene_id)) AS scene_id
        FROM ready r JOIN scene_tiles st USING (scene_id) GROUP BY st.tile) ws
    ON ws.scene_id = b.scene_id AND ws.tile = b.tile
  JOIN zone z ON z.tile = b.tile AND z.px_row = b.px_row AND z.px_col = b.px_col
  WHERE b.band = 'SCL' AND z.cell_idx IS NOT NULL
  GROUP BY z.cell_idx) w USING (cell_idx)
