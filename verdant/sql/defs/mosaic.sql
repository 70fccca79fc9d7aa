-- Median of the clear summer observations per pixel and year.
SELECT g.tile, CAST(year(m.datetime) AS INTEGER) AS year, g.px_row, g.px_col, median(g.value) AS green, median(r.value) AS red,
       median(n.value) AS nir, median((n.value - r.value) / CAST(n.value + r.value AS DOUBLE)) AS ndvi, count(*) AS n_obs
FROM block_pixels g
JOIN block_pixels r ON r.band = 'B04' AND r.scene_id = g.scene_id AND r.px_row = g.px_row AND r.px_col = g.px_col
JOIN block_pixels n ON n.band = 'B08' AND n.scene_id = g.scene_id AND n.px_row = g.px_row AND n.px_col = g.px_col
JOIN block_pixels s ON s.band = 'SCL' AND s.scene_id = g.scene_id AND s.px_row = g.px_row AND s.px_col = g.px_col
JOIN ready m ON m.scene_id = g.scene_id
WHERE g.band = 'B03' AND g.value > 0 AND r.value > 0 AND n.value > 0 AND s.value IN (4, 5, 6, 7)
  AND strftime(m.datetime, '%m-%d') BETWEEN '06-15' AND '08-31'
GROUP BY ALL
