SELECT v.table_path, v.version, v.operation, v.committed_at, v.n_add, v.n_remove,
       CAST((SELECT count(*) FROM (SELECT live FROM file_actions a WHERE a.table_path = v.table_path AND a.version <= v.version
                                   QUALIFY row_number() OVER (PARTITION BY a.path ORDER BY a.version DESC) = 1) WHERE live) AS BIGINT) AS live_files,
       CAST(coalesce((SELECT sum(size) FROM (SELECT live, size FROM file_actions a WHERE a.table_path = v.table_path AND a.version <= v.version
                                   QUALIFY row_number() OVER (PARTITION BY a.path ORDER BY a.version DESC) = 1) WHERE live), 0) AS BIGINT) AS live_bytes
FROM (SELECT table_path, version,
             arg_max(commit_info.operation, line_no) FILTER (WHERE commit_info IS NOT NULL) AS operation,
             make_timestamp(arg_max(commit_info.timestamp, line_no) FILTER (WHERE commit_info IS NOT NULL) * 1000) AS committed_at,
             count(*) FILTER (WHERE "add" IS NOT NULL) AS n_add, count(*) FILTER (WHERE "remove" IS NOT NULL) AS n_remove
      FROM table_commits GROUP BY table_path, version) v
