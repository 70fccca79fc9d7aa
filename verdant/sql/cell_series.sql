SELECT observed_on, scene_id, ndvi_mean, clear_pct FROM fact
WHERE year(observed_on) = 2025 AND cell_idx = (
  SELECT f.cell_idx FROM fact f JOIN dim_region r ON r.cell_idx = f.cell_idx AND r.is_land
  WHERE strftime(f.observed_on, '%Y-%m') = '2025-07'
  GROUP BY f.cell_idx ORDER BY avg(f.ndvi_mean) DESC, f.cell_idx LIMIT 1)
ORDER BY observed_on, scene_id
