SELECT f.cell_idx, avg(f.ndvi_mean) AS mean_ndvi, count(*) AS n_obs
FROM fact f JOIN dim_region r ON r.cell_idx = f.cell_idx AND r.is_land
WHERE strftime(f.observed_on, '%Y-%m') = '2025-07'
GROUP BY f.cell_idx ORDER BY mean_ndvi DESC, f.cell_idx LIMIT 1
