-- The latest landing of every block of every band.
SELECT * FROM band_chunks
QUALIFY row_number() OVER (PARTITION BY scene_id, tile, band, row0, col0, height, width
                           ORDER BY landed_at DESC) = 1
