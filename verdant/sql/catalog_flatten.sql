SELECT id AS scene_id, collection, properties.datetime AS datetime_text, properties."grid:code" AS tile,
       properties."eo:cloud_cover" AS cloud_cover, properties.nodata_pixel_percentage AS nodata_pct,
       list_filter(assets, lambda a: a.key = 'green')[1].href AS href_B03,
       list_filter(assets, lambda a: a.key = 'red')[1].href AS href_B04,
       list_filter(assets, lambda a: a.key = 'nir')[1].href AS href_B08,
       list_filter(assets, lambda a: a.key = 'scl')[1].href AS href_SCL
FROM scene_items
WHERE properties.datetime IS NOT NULL
  AND len(list_filter(['green', 'red', 'nir', 'scl'],
                      lambda k: NOT list_contains(list_transform(assets, lambda a: a.key), k))) = 0
