SELECT scene_id, date AS observed_on, cell_idx, ndvi_mean, ndvi_std, ndwi_mean, pixel_count, observed_count,
       valid_count, coverage_pct, clear_pct
FROM silver WHERE valid_count > 0
