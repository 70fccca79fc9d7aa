SELECT k.scene_id, k.code,
       CASE k.code WHEN 0 THEN 'no_data' WHEN 1 THEN 'saturated' WHEN 2 THEN 'dark' WHEN 3 THEN 'cloud_shadow'
                   WHEN 4 THEN 'vegetation' WHEN 5 THEN 'not_vegetated' WHEN 6 THEN 'water'
                   WHEN 7 THEN 'unclassified' WHEN 8 THEN 'cloud_medium' WHEN 9 THEN 'cloud_high'
                   WHEN 10 THEN 'thin_cirrus' WHEN 11 THEN 'snow' ELSE '?' END AS name,
       coalesce(c.pixels, 0) AS pixels, coalesce(c.pixels, 0) / t.total AS share
FROM (SELECT DISTINCT scene_id, unnest(range(12)) AS code FROM block_pixels WHERE band = 'SCL'
      UNION SELECT DISTINCT scene_id, value FROM block_pixels WHERE band = 'SCL') k
LEFT JOIN (SELECT scene_id, value AS code, count(*) AS pixels FROM block_pixels WHERE band = 'SCL' GROUP BY ALL) c
  USING (scene_id, code)
JOIN (SELECT scene_id, count(*) AS total FROM block_pixels WHERE band = 'SCL' GROUP BY scene_id) t USING (scene_id)
