SELECT i.id AS scene_id,
       CASE WHEN NOT i.good THEN 'rejected' WHEN m.scene_id IS NULL THEN 'cloudy' WHEN b.bands IS NULL THEN 'not_landed'
            WHEN NOT list_has_all(b.bands, ['B03', 'B04', 'B08', 'SCL']) THEN 'incomplete'
            WHEN f.n IS NULL THEN 'not_clear' WHEN u.n IS NULL THEN 'unusable' ELSE 'used' END AS stopped_at,
       list_filter(['B03', 'B04', 'B08', 'SCL'], lambda x: NOT list_contains(coalesce(b.bands, []), x)) AS missing_bands,
       coalesce(f.n, 0) AS fact_cells, coalesce(u.n, 0) AS usable_cells
FROM (SELECT id, collection,
             regexp_matches(coalesce(properties.datetime, ''), '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:?\d{2})$')
             AND list_has_all(list_transform(assets, lambda a: a.key), ['green', 'red', 'nir', 'scl']) AS good
      FROM scene_items QUALIFY row_number() OVER (PARTITION BY id ORDER BY published_at DESC) = 1) i
LEFT JOIN manifest m ON m.scene_id = i.id
LEFT JOIN (SELECT scene_id, list(DISTINCT band) AS bands FROM band_chunks GROUP BY scene_id) b ON b.scene_id = i.id
LEFT JOIN (SELECT scene_id, count(*) AS n FROM fact GROUP BY scene_id) f ON f.scene_id = i.id
LEFT JOIN (SELECT scene_id, count(*) AS n FROM usable GROUP BY scene_id) u ON u.scene_id = i.id
WHERE i.collection = 'optical-l2a'
