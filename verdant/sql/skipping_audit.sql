SELECT table_path, count(*) AS live_files, count(*) FILTER (WHERE must) AS must_read,
       count(*) - count(*) FILTER (WHERE must) AS skipped
FROM (SELECT table_path, stats IS NULL OR lo IS NULL OR hi IS NULL OR (lo <= 300 AND hi >= 300) AS must
      FROM (SELECT table_path, stats, CAST(json_extract_string(stats, '$.minValues.cell_idx') AS DOUBLE) AS lo,
                   CAST(json_extract_string(stats, '$.maxValues.cell_idx') AS DOUBLE) AS hi FROM live_files))
GROUP BY table_path
