-- One transform, CRS and size per tile, from the headers of the tile's landed scenes.
SELECT t.tile, min(r.crs) AS crs, min(r.width) AS width, min(r.height) AS height,
       min(r.transform.a) AS a, min(r.transform.b) AS b, min(r.transform.c) AS c,
       min(r.transform.d) AS d, min(r.transform.e) AS e, min(r.transform.f) AS f
FROM raster_headers r JOIN scene_tiles t USING (scene_id)
GROUP BY t.tile
