SELECT scene_id, band, count(*) AS n, 100.0 * count(*) FILTER (WHERE value = 0) / count(*) AS zero_pct
FROM block_pixels WHERE px_row % 10 = 0 AND px_col % 10 = 0 GROUP BY scene_id, band
