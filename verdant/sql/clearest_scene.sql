SELECT tile, strftime(datetime, '%Y-%m') AS year_month,
       arg_min(scene_id, (cloud_cover, datetime, scene_id)) AS scene_id,
       arg_min(cloud_cover, (cloud_cover, datetime, scene_id)) AS cloud_cover,
       arg_min(nodata_pct, (cloud_cover, datetime, scene_id)) AS nodata_pct
FROM manifest WHERE nodata_pct < 5
GROUP BY tile, strftime(datetime, '%Y-%m')
