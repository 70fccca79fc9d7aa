SELECT v.table_path, v.latest_version, coalesce(l.num_files, 0) AS num_files, coalesce(l.size_bytes, 0) AS size_bytes
FROM (SELECT table_path, max(version) AS latest_version FROM table_commits GROUP BY table_path) v
LEFT JOIN (SELECT table_path, count(*) AS num_files, sum(size) AS size_bytes FROM live_files GROUP BY table_path) l
  USING (table_path)
