SELECT 'silver' AS table_name, 'scene_id,cell_idx' AS column_name,
       (SELECT count(*) FROM (SELECT scene_id, cell_idx FROM silver GROUP BY ALL HAVING count(*) > 1)) AS failures
UNION ALL SELECT 'fact_measurement', 'scene_id,cell_idx', (SELECT count(*) FROM (SELECT scene_id, cell_idx FROM fact GROUP BY ALL HAVING count(*) > 1))
UNION ALL SELECT 'cell_year_composite', 'cell_idx,year', (SELECT count(*) FROM (SELECT cell_idx, year FROM composite GROUP BY ALL HAVING count(*) > 1))
