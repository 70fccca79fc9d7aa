SELECT 'silver' AS table_name, count(*) AS n_rows, count(DISTINCT scene_id) AS n_scenes FROM silver
UNION ALL SELECT 'fact', count(*), count(DISTINCT scene_id) FROM fact
