-- Scene measurements per (scene, cell) over positions stored in all four bands.
SELECT scene_id, date, cell_idx,
       CASE WHEN valid_count > 0 THEN ndvi_mean END AS ndvi_mean,
       CASE WHEN valid_count > 0 THEN ndvi_std END AS ndvi_std,
       CASE WHEN valid_count > 0 THEN ndwi_mean END AS ndwi_mean,
       pixel_count, observed_count, valid_count,
       round(100.0 * observed_count / pixel_count, 2) AS coverage_pct,
       CASE WHEN observed_count > 0 THEN round(100.0 * valid_count / observed_count, 2) END AS clear_pct,
       strftime(date, '%Y-%m') AS year_month
FROM (
  SELECT g.scene_id, CAST(m.datetime AS DATE) AS date, z.cell_idx,
         avg(CASE WHEN valid THEN (nir - red) / (nir + red) END) AS ndvi_mean,
         stddev_pop(CASE WHEN valid THEN (nir - red) / (nir + red) END) AS ndvi_std,
         avg(CASE WHEN valid THEN (green - nir) / (green + nir) END) AS ndwi_mean,
         count(*) AS pixel_count, count(*) FILTER (WHERE observed) AS observed_count,
         count(*) FILTER (WHERE valid) AS valid_count
  FROM (
    SELECT *, observed AND scl IN (4, 5, 6, 7) AS valid
    FROM (
      SELECT g.scene_id, g.tile, g.px_row, g.px_col, CAST(g.value AS DOUBLE) AS green,
             CAST(r.value AS DOUBLE) AS red, CAST(n.value AS DOUBLE) AS nir, s.value AS scl,
             g.value > 0 AND r.value > 0 AND n.value > 0 AND s.value <> 0 AS observed
      FROM block_pixels g
      JOIN block_pixels r ON r.band = 'B04' AND r.scene_id = g.scene_id AND r.px_row = g.px_row AND r.px_col = g.px_col
      JOIN block_pixels n ON n.band = 'B08' AND n.scene_id = g.scene_id AND n.px_row = g.px_row AND n.px_col = g.px_col
      JOIN block_pixels s ON s.band = 'SCL' AND s.scene_id = g.scene_id AND s.px_row = g.px_row AND s.px_col = g.px_col
      WHERE g.band = 'B03')) g
  JOIN zone z ON z.tile = g.tile AND z.px_row = g.px_row AND z.px_col = g.px_col AND z.cell_idx IS NOT NULL
  JOIN manifest m ON m.scene_id = g.scene_id
  GROUP BY ALL)
