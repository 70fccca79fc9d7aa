SELECT s AS interval_start, s + INTERVAL 1 DAY AS interval_end, count(m.scene_id) AS scenes,
       CASE WHEN count(m.scene_id) = 0 THEN 'skip' ELSE 'ok' END AS status
FROM (SELECT CAST(d AS TIMESTAMP) AS s
      FROM range(DATE '2025-01-01', DATE '2027-01-01', INTERVAL 1 DAY) t(d)) spine
LEFT JOIN manifest m ON m.datetime >= spine.s AND m.datetime < spine.s + INTERVAL 1 DAY
GROUP BY s
