SELECT table_path, version, CAST(position AS INTEGER) AS position, committed_at, operation, n_add, n_remove, rows_added
FROM (
  SELECT table_path, version,
         row_number() OVER (PARTITION BY table_path ORDER BY version DESC) AS position,
         make_timestamp(arg_max(commit_info.timestamp, line_no) FILTER (WHERE commit_info IS NOT NULL) * 1000) AS committed_at,
         arg_max(commit_info.operation, line_no) FILTER (WHERE commit_info IS NOT NULL) AS operation,
         count(*) FILTER (WHERE "add" IS NOT NULL) AS n_add, count(*) FILTER (WHERE "remove" IS NOT NULL) AS n_remove,
         sum(CAST(json_extract_string("add".stats, '$.numRecords') AS BIGINT)) AS rows_added
  FROM table_commits GROUP BY table_path, version)
WHERE position <= 10
