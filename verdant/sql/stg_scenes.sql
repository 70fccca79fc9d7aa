SELECT scene_id, datetime AS captured_at, CAST(datetime AS DATE) AS observed_on, tile, cloud_cover, nodata_pct,
       left(scene_id, 3) AS satellite
FROM manifest
