SELECT scene_id, band, count(*) AS pixels, 100.0 * count(*) FILTER (WHERE value = 0) / count(*) AS zero_pct
FROM block_pixels GROUP BY scene_id, band
