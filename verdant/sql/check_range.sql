SELECT 'dim_region' AS table_name, 'water_pct' AS column_name, count(*) FILTER (WHERE isnan(water_pct) OR water_pct < 0 OR water_pct > 100) AS failures FROM dim_region
UNION ALL SELECT 'dim_scene', 'declared_cloud_pct', count(*) FILTER (WHERE isnan(declared_cloud_pct) OR declared_cloud_pct < 0 OR declared_cloud_pct > 100) FROM dim_scene
UNION ALL SELECT 'dim_scene', 'measured_coverage_pct', count(*) FILTER (WHERE isnan(measured_coverage_pct) OR measured_coverage_pct < 0 OR measured_coverage_pct > 100) FROM dim_scene
UNION ALL SELECT 'fact_measurement', 'ndvi_mean', count(*) FILTER (WHERE isnan(ndvi_mean) OR ndvi_mean < -1 OR ndvi_mean > 1) FROM fact
UNION ALL SELECT 'fact_measurement', 'coverage_pct', count(*) FILTER (WHERE isnan(coverage_pct) OR coverage_pct < 0 OR coverage_pct > 100) FROM fact
UNION ALL SELECT 'fact_measurement', 'clear_pct', count(*) FILTER (WHERE isnan(clear_pct) OR clear_pct < 0 OR clear_pct > 100) FROM fact
UNION ALL SELECT 'vegetation_change', 'delta_summer', count(*) FILTER (WHERE isnan(delta_summer) OR delta_summer < -2 OR delta_summer > 2) FROM change
