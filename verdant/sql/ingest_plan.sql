SELECT m.scene_id, b.band,
       CASE WHEN EXISTS (SELECT 1 FROM band_chunks c WHERE c.scene_id = m.scene_id AND c.band = b.band)
            THEN 'skip' ELSE 'write' END AS action
FROM manifest m CROSS JOIN (VALUES ('B03'), ('B04'), ('B08'), ('SCL')) b(band)
WHERE m.datetime >= TIMESTAMP '2025-01-01 00:00:00' AND m.datetime < TIMESTAMP '2027-01-01 00:00:00'
