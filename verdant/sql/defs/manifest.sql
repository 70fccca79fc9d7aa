-- Catalog items to the manifest: latest version per id, good items only, l2a, cloud below 80.
SELECT id AS scene_id,
       CAST(properties.datetime AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS datetime,
       properties."grid:code" AS tile,
       properties."eo:cloud_cover" AS cloud_cover,
       properties.nodata_pixel_percentage AS nodata_pct,
       list_filter(assets, lambda a: a.key = 'green')[1].href AS href_B03,
       list_filter(assets, lambda a: a.key = 'red')[1].href AS href_B04,
       list_filter(assets, lambda a: a.key = 'nir')[1].href AS href_B08,
       list_filter(assets, lambda a: a.key = 'scl')[1].href AS href_SCL
FROM (SELECT * FROM scene_items
      QUALIFY row_number() OVER (PARTITION BY id ORDER BY published_at DESC) = 1) latest
WHERE regexp_matches(coalesce(properties.datetime, ''),
                     '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:?\d{2})$')
  AND list_contains(list_transform(assets, lambda a: a.key), 'green')
  AND list_contains(list_transform(assets, lambda a: a.key), 'red')
  AND list_contains(list_transform(assets, lambda a: a.key), 'nir')
  AND list_contains(list_transform(assets, lambda a: a.key), 'scl')
  AND collection = 'optical-l2a'
  AND properties."eo:cloud_cover" < 80
