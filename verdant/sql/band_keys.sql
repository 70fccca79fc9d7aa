SELECT 'bronze/scene_id=' || scene_id || '/' || band || '.tif' AS key, scene_id, band
FROM (SELECT DISTINCT scene_id, band FROM band_chunks)
