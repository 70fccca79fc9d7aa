SELECT table_path, path, size, stats FROM file_actions
QUALIFY row_number() OVER (PARTITION BY table_path, path ORDER BY version DESC) = 1 AND live
