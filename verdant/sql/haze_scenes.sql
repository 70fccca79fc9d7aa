SELECT scene_id, observed_on, count(*) AS compared_cells, median(ndvi_mean - expected) AS median_residual
FROM (
  SELECT scene_id, observed_on, ndvi_mean,
         CASE WHEN next_on = previous_on THEN (previous + next) / 2
              ELSE previous + (next - previous) * date_diff('day', previous_on, observed_on) / date_diff('day', previous_on, next_on)
         END AS expected
  FROM (
    SELECT scene_id, CAST(observed_on AS DATE) AS observed_on, ndvi_mean,
           CAST(lag(observed_on) OVER cell AS DATE) AS previous_on, CAST(lead(observed_on) OVER cell AS DATE) AS next_on,
           lag(ndvi_mean) OVER cell AS previous, lead(ndvi_mean) OVER cell AS next
    FROM usable
    WINDOW cell AS (PARTITION BY cell_idx ORDER BY observed_on, scene_id)
  )
)
WHERE expected IS NOT NULL
GROUP BY ALL
