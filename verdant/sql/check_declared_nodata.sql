SELECT scene_id, declared_nodata_pct, round(100 - measured_coverage_pct, 2) AS measured_nodata_pct
FROM dim_scene WHERE abs((100 - measured_coverage_pct) - declared_nodata_pct) > 5
