SELECT b.cell_idx, count(*) FILTER (WHERE a.scene_id IS NULL) AS n_removed,
       median(b.ndvi_mean) FILTER (WHERE a.scene_id IS NULL) AS removed_median_ndvi,
       count(*) FILTER (WHERE a.scene_id IS NOT NULL) AS n_kept,
       median(a.ndvi_mean - b.ndvi_mean) FILTER (WHERE a.scene_id IS NOT NULL) AS kept_median_shift
FROM unmasked_fact b LEFT JOIN fact a ON a.cell_idx = b.cell_idx AND a.scene_id = b.scene_id
WHERE year(b.observed_on) = 2025
GROUP BY b.cell_idx
