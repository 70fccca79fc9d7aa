SELECT cell_idx, cell_id, lat, lon, area_km2 FROM cells_geo
