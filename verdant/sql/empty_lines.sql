SELECT r.scene_id, r.band, r.zero_rows, r.first_zero_row, r.last_zero_row, c.zero_cols, c.first_zero_col, c.last_zero_col
FROM (SELECT scene_id, band, count(*) FILTER (WHERE z) AS zero_rows, min(px_row) FILTER (WHERE z) AS first_zero_row,
             max(px_row) FILTER (WHERE z) AS last_zero_row
      FROM (SELECT scene_id, band, px_row, bool_and(value = 0) AS z FROM block_pixels GROUP BY ALL) GROUP BY ALL) r
JOIN (SELECT scene_id, band, count(*) FILTER (WHERE z) AS zero_cols, min(px_col) FILTER (WHERE z) AS first_zero_col,
             max(px_col) FILTER (WHERE z) AS last_zero_col
      FROM (SELECT scene_id, band, px_col, bool_and(value = 0) AS z FROM block_pixels GROUP BY ALL) GROUP BY ALL) c
  USING (scene_id, band)
