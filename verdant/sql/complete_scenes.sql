SELECT scene_id FROM band_chunks WHERE band IN ('B03', 'B04', 'B08', 'SCL')
GROUP BY scene_id HAVING count(DISTINCT band) = 4
