SELECT z.cell_idx, count(*) AS compared_pixels, count(*) FILTER (WHERE delta <= -0.1) AS lost_pixels,
       count(*) FILTER (WHERE delta <= -0.1) * any_value(abs(t.a * t.e)) / 10000 AS lost_ha,
       100.0 * count(*) FILTER (WHERE delta <= -0.1) / count(*) AS lost_pct, avg(delta) FILTER (WHERE delta <= -0.1) AS mean_lost_delta
FROM (SELECT a.tile, a.px_row, a.px_col, b.ndvi - a.ndvi AS delta
      FROM mosaic a JOIN mosaic b ON a.tile = b.tile AND a.px_row = b.px_row AND a.px_col = b.px_col
      WHERE a.year = 2025 AND b.year = 2026 AND a.n_obs >= 4 AND b.n_obs >= 4) d
JOIN zone z ON z.tile = d.tile AND z.px_row = d.px_row AND z.px_col = d.px_col
JOIN dim_region c ON c.cell_idx = z.cell_idx AND c.is_land
JOIN tile_transform t ON t.tile = d.tile
GROUP BY z.cell_idx
