SELECT cell_idx, year,
       median(ndvi_mean) FILTER (WHERE in_summer_window) AS ndvi_summer_median,
       count(*) FILTER (WHERE in_summer_window) AS n_summer_obs,
       quantile_cont(ndvi_mean, 0.9) FILTER (WHERE growing_season) AS ndvi_season_p90,
       count(*) FILTER (WHERE growing_season) AS n_season_obs
FROM usable GROUP BY cell_idx, year
