SELECT cell_idx, lon, lat FROM cells_geo
