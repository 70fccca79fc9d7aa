SELECT scene_id, count(*) AS n, count(v) / count(*) AS finite_share, avg(v) AS ndvi_mean, min(v) AS ndvi_min,
       max(v) AS ndvi_max
FROM (SELECT r.scene_id, CASE WHEN n.value + r.value > 0
                              THEN (n.value - r.value)::DOUBLE / (n.value + r.value) END AS v
      FROM block_pixels r JOIN block_pixels n
        ON n.band = 'B08' AND n.scene_id = r.scene_id AND n.px_row = r.px_row AND n.px_col = r.px_col
      WHERE r.band = 'B04')
GROUP BY scene_id
