SELECT id, CAST(properties.datetime AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS datetime,
       properties."eo:cloud_cover" AS cloud_cover, properties."grid:code" AS tile
FROM (SELECT * FROM scene_items QUALIFY row_number() OVER (PARTITION BY id ORDER BY published_at DESC) = 1)
WHERE collection = 'optical-l2a'
  AND regexp_matches(coalesce(properties.datetime, ''),
                     '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:?\d{2})$')
  AND CAST(properties.datetime AS TIMESTAMPTZ) >= TIMESTAMPTZ '2025-06-01 00:00:00+00'
  AND CAST(properties.datetime AS TIMESTAMPTZ) < TIMESTAMPTZ '2025-09-01 00:00:00+00'
  AND bbox[1] <= 180 AND bbox[3] >= -180 AND bbox[2] <= 90 AND bbox[4] >= -90
  AND properties."eo:cloud_cover" < 80
