-- The fact as it would be without the class mask: every observed pixel counts as clear.
SELECT scene_id, date AS observed_on, cell_idx, ndvi_mean FROM (
  SELECT g.scene_id, CAST(m.datetime AS DATE) AS date, z.cell_idx,
         avg(CASE WHEN observed THEN (nir - red) / (nir + red) END) AS ndvi_mean,
         count(*) FILTER (WHERE observed) AS valid_count
  FROM (SELECT g.scene_id, g.tile, g.px_row, g.px_col, CAST(r.value AS DOUBLE) AS red, CAST(n.value AS DOUBLE) AS nir,
               g.value > 0 AND r.value > 0 AND n.value > 0 AND s.value <> 0 AS observed
        FROM block_pixels g
        JOIN block_pixels r ON r.band = 'B04' AND r.scene_id = g.scene_id AND r.px_row = g.px_row AND r.px_col = g.px_col
        JOIN block_pixels n ON n.band = 'B08' AND n.scene_id = g.scene_id AND n.px_row = g.px_row AND n.px_col = g.px_col
        JOIN block_pixels s ON s.band = 'SCL' AND s.scene_id = g.scene_id AND s.px_row = g.px_row AND s.px_col = g.px_col
        WHERE g.band = 'B03') g
  JOIN zone z ON z.tile = g.tile AND z.px_row = g.px_row AND z.px_col = g.px_col AND z.cell_idx IS NOT NULL
  JOIN manifest m ON m.scene_id = g.scene_id
  GROUP BY ALL)
WHERE valid_count > 0
