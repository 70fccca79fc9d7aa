SELECT 'fact_measurement' AS table_name, 'cell_idx' AS column_name,
       count(*) FILTER (WHERE cell_idx IS NOT NULL AND cell_idx NOT IN (SELECT cell_idx FROM dim_region WHERE cell_idx IS NOT NULL)) AS failures FROM fact
UNION ALL SELECT 'fact_measurement', 'scene_id',
       count(*) FILTER (WHERE scene_id IS NOT NULL AND scene_id NOT IN (SELECT scene_id FROM dim_scene WHERE scene_id IS NOT NULL)) FROM fact
UNION ALL SELECT 'fact_measurement', 'observed_on',
       count(*) FILTER (WHERE observed_on IS NOT NULL AND observed_on NOT IN (SELECT date_day FROM dim_date)) FROM fact
