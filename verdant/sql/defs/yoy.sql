SELECT a.cell_idx, a.ndvi_summer_median AS summer_2025, b.ndvi_summer_median AS summer_2026,
       b.ndvi_summer_median - a.ndvi_summer_median AS delta_summer,
       a.ndvi_season_p90 AS peak_2025, b.ndvi_season_p90 AS peak_2026,
       b.ndvi_season_p90 - a.ndvi_season_p90 AS delta_peak,
       a.n_summer_obs AS n_obs_2025, b.n_summer_obs AS n_obs_2026
FROM composite a JOIN composite b ON a.cell_idx = b.cell_idx AND a.year = 2025 AND b.year = 2026
WHERE a.n_summer_obs >= 4 AND b.n_summer_obs >= 4
