SELECT m.scene_id, m.datetime AS captured_at, CAST(m.datetime AS DATE) AS observed_on, m.tile,
       substr(m.scene_id, 1, 3) AS satellite, m.cloud_cover AS declared_cloud_pct,
       m.nodata_pct AS declared_nodata_pct, s.measured_coverage_pct, s.measured_clear_pct,
       s.measured_coverage_pct >= 95 AS is_full_tile
FROM manifest m
LEFT JOIN (SELECT scene_id, 100.0 * sum(observed_count) / sum(pixel_count) AS measured_coverage_pct,
                  100.0 * sum(valid_count) / nullif(sum(observed_count), 0) AS measured_clear_pct
           FROM silver GROUP BY scene_id) s USING (scene_id)
