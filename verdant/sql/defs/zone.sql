-- Zone raster: each stored position of a tile and the smallest cell whose closed hexagon holds its centre.
SELECT p.tile, p.px_row, p.px_col, min(h.cell_idx) AS cell_idx
FROM (SELECT DISTINCT b.tile, b.px_row, b.px_col,
             t.c + t.a * (b.px_col + 0.5) AS x, t.f + t.e * (b.px_row + 0.5) AS y
      FROM block_pixels b
      JOIN (SELECT c.tile, min(r.transform.a) AS a, min(r.transform.c) AS c,
                   min(r.transform.e) AS e, min(r.transform.f) AS f
            FROM raster_headers r JOIN (SELECT DISTINCT scene_id, tile FROM band_chunks) c USING (scene_id)
            GROUP BY c.tile) t USING (tile)) p
LEFT JOIN (
    SELECT cell_idx, tile, boundary,
           list_min(list_transform(boundary, lambda v: v.x)) AS min_x, list_max(list_transform(boundary, lambda v: v.x)) AS max_x,
           list_min(list_transform(boundary, lambda v: v.y)) AS min_y, list_max(list_transform(boundary, lambda v: v.y)) AS max_y
    FROM hex_cells) h
  ON h.tile = p.tile AND p.x BETWEEN h.min_x AND h.max_x AND p.y BETWEEN h.min_y AND h.max_y
 AND (list_bool_and(list_transform(range(len(h.boundary)), lambda k: (h.boundary[(k + 1) % len(h.boundary) + 1].x - h.boundary[k + 1].x) * (p.y - h.boundary[k + 1].y)
        - (h.boundary[(k + 1) % len(h.boundary) + 1].y - h.boundary[k + 1].y) * (p.x - h.boundary[k + 1].x) >= 0))
   OR list_bool_and(list_transform(range(len(h.boundary)), lambda k: (h.boundary[(k + 1) % len(h.boundary) + 1].x - h.boundary[k + 1].x) * (p.y - h.boundary[k + 1].y)
        - (h.boundary[(k + 1) % len(h.boundary) + 1].y - h.boundary[k + 1].y) * (p.x - h.boundary[k + 1].x) <= 0)))
GROUP BY p.tile, p.px_row, p.px_col
