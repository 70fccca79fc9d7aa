SELECT cell_idx, cell_id, lat, lon, area_km2, pixels_in_tile,
       CASE WHEN NOT isnan(water_pct) THEN water_pct END AS water_pct,
       pixels_in_tile > 0 AS in_tile,
       pixels_in_tile > 0 AND coalesce(CASE WHEN NOT isnan(water_pct) THEN water_pct END, 100) < 90 AS is_land
FROM cells_table
