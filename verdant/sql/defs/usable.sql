SELECT f.cell_idx, f.scene_id, f.observed_on, d.year, f.ndvi_mean, d.in_summer_window,
       d.month BETWEEN 5 AND 9 AS growing_season
FROM fact f JOIN dim_date d ON d.date_day = f.observed_on
JOIN dim_region r ON r.cell_idx = f.cell_idx AND r.is_land
WHERE f.coverage_pct >= 70 AND f.clear_pct >= 70
