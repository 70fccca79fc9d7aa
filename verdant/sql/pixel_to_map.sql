SELECT o.tile, o.row0, o.col0, t.a * (o.col0 + 0.5) + t.b * (o.row0 + 0.5) + t.c AS x,
       t.d * (o.col0 + 0.5) + t.e * (o.row0 + 0.5) + t.f AS y
FROM (SELECT DISTINCT tile, row0, col0 FROM band_chunks) o JOIN tile_transform t USING (tile)
