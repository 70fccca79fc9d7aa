SELECT 'cells' AS table_name, 'cell_idx' AS column_name,
       (SELECT count(*) FROM (SELECT cell_idx FROM cells_table WHERE cell_idx IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS failures
UNION ALL SELECT 'scenes', 'scene_id', (SELECT count(*) FROM (SELECT scene_id FROM manifest WHERE scene_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'dim_region', 'cell_idx', (SELECT count(*) FROM (SELECT cell_idx FROM dim_region WHERE cell_idx IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'dim_scene', 'scene_id', (SELECT count(*) FROM (SELECT scene_id FROM dim_scene WHERE scene_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'dim_date', 'date_day', (SELECT count(*) FROM (SELECT date_day FROM dim_date WHERE date_day IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'vegetation_change', 'cell_idx', (SELECT count(*) FROM (SELECT cell_idx FROM change WHERE cell_idx IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
