SELECT f.table_path, f.path, f.size_bytes, f.modified_at AT TIME ZONE 'UTC' AS modified_at
FROM file_listing f
WHERE f.table_path IN (SELECT table_path FROM table_commits)
  AND NOT EXISTS (SELECT 1 FROM live_files l WHERE l.table_path = f.table_path AND l.path = f.path)
  AND NOT list_bool_or(list_transform(string_split(f.path, '/'), lambda s: starts_with(s, '_') OR starts_with(s, '.')))
  AND f.modified_at < TIMESTAMPTZ '2027-01-10 00:00:00+00' - INTERVAL 168 HOUR
