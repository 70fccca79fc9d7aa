-- One row per stored pixel of the latest landings.
SELECT scene_id, tile, band,
       row0 + (i // width) AS px_row, col0 + (i % width) AS px_col, v AS value
FROM (SELECT scene_id, tile, band, row0, col0, width,
             unnest(pixel_values) AS v, unnest(range(len(pixel_values))) AS i
      FROM latest_blocks)
