SELECT 'silver' AS table_name, 'scene_id' AS column_name, count(*) FILTER (WHERE scene_id IS NULL) AS failures FROM silver
UNION ALL SELECT 'silver', 'cell_idx', count(*) FILTER (WHERE cell_idx IS NULL) FROM silver
UNION ALL SELECT 'cells', 'cell_idx', count(*) FILTER (WHERE cell_idx IS NULL) FROM cells_table
UNION ALL SELECT 'scenes', 'scene_id', count(*) FILTER (WHERE scene_id IS NULL) FROM manifest
UNION ALL SELECT 'dim_region', 'cell_idx', count(*) FILTER (WHERE cell_idx IS NULL) FROM dim_region
UNION ALL SELECT 'dim_scene', 'scene_id', count(*) FILTER (WHERE scene_id IS NULL) FROM dim_scene
UNION ALL SELECT 'dim_date', 'date_day', count(*) FILTER (WHERE date_day IS NULL) FROM dim_date
UNION ALL SELECT 'fact_measurement', 'cell_idx', count(*) FILTER (WHERE cell_idx IS NULL) FROM fact
UNION ALL SELECT 'fact_measurement', 'scene_id', count(*) FILTER (WHERE scene_id IS NULL) FROM fact
UNION ALL SELECT 'fact_measurement', 'observed_on', count(*) FILTER (WHERE observed_on IS NULL) FROM fact
UNION ALL SELECT 'fact_measurement', 'ndvi_mean', count(*) FILTER (WHERE ndvi_mean IS NULL) FROM fact
UNION ALL SELECT 'fact_measurement', 'observed_count', count(*) FILTER (WHERE observed_count IS NULL) FROM fact
UNION ALL SELECT 'vegetation_change', 'cell_idx', count(*) FILTER (WHERE cell_idx IS NULL) FROM change
UNION ALL SELECT 'vegetation_change', 'delta_summer', count(*) FILTER (WHERE delta_summer IS NULL) FROM change
