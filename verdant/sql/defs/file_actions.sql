-- Add and remove lines, the last one of each (table, path, version).
SELECT table_path, path, version, kind = 'add' AS live, CASE WHEN kind = 'add' THEN size END AS size,
       CASE WHEN kind = 'add' THEN stats END AS stats
FROM (SELECT table_path, version, line_no, "add".path AS path, 'add' AS kind, "add".size AS size, "add".stats AS stats
      FROM table_commits WHERE "add" IS NOT NULL
      UNION ALL
      SELECT table_path, version, line_no, "remove".path, 'remove', "remove".size, NULL
      FROM table_commits WHERE "remove" IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY table_path, path, version ORDER BY line_no DESC) = 1
