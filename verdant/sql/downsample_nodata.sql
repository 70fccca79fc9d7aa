SELECT scene_id, band, px_row // 2 AS block_row, px_col // 2 AS block_col,
       CASE WHEN count(*) FILTER (WHERE value <> 0) = 0 THEN 0
            ELSE CAST(round_even(sum(value) FILTER (WHERE value <> 0) / count(*) FILTER (WHERE value <> 0), 0) AS INTEGER) END AS value
FROM block_pixels WHERE band IN ('B03', 'B04', 'B08')
GROUP BY scene_id, band, px_row // 2, px_col // 2 HAVING count(*) = 4
