SELECT scene_id, datetime, CAST(row_number() OVER (ORDER BY datetime, scene_id) AS INTEGER) AS position
FROM manifest
WHERE datetime >= TIMESTAMP '2025-06-01 00:00:00' AND datetime < TIMESTAMP '2025-09-01 00:00:00'
ORDER BY datetime, scene_id LIMIT 10
