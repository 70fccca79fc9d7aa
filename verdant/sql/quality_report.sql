-- Every data test with its failures, severity and status.
SELECT test_name, severity, failures, CASE WHEN failures = 0 THEN 'pass' ELSE severity END AS status
FROM (SELECT test_name, CAST(failures AS BIGINT) AS failures,
             CASE WHEN split_part(test_name, ':', 1) IN ('check_declared_nodata', 'check_failed_stages', 'check_latest_usable', 'check_slow_stages') THEN 'warn' ELSE 'error' END AS severity
      FROM (
SELECT 'check_not_null:' || table_name || '.' || column_name AS test_name, failures FROM (
SELECT 'silver' AS table_name, 'scene_id' AS column_name, count(*) FILTER (WHERE scene_id IS NULL) AS failures FROM silver
UNION ALL SELECT 'silver', 'cell_idx', count(*) FILTER (WHERE cell_idx IS NULL) FROM silver
UNION ALL SELECT 'cells', 'cell_idx', count(*) FILTER (WHERE cell_idx IS NULL) FROM cells_table
UNION ALL SELECT 'scenes', 'scene_id', count(*) FILTER (WHERE scene_id IS NULL) FROM manifest
UNION ALL SELECT 'dim_region', 'cell_idx', count(*) FILTER (WHERE cell_idx IS NULL) FROM dim_region
UNION ALL SELECT 'dim_scene', 'scene_id', count(*) FILTER (WHERE scene_id IS NULL) FROM dim_scene
UNION ALL SELECT 'dim_date', 'date_day', count(*) FILTER (WHERE date_day IS NULL) FROM dim_date
UNION ALL SELECT 'fact_measurement', 'cell_idx', count(*) FILTER (WHERE cell_idx IS NULL) FROM fact
UNION ALL SELECT 'fact_measurement', 'scene_id', count(*) FILTER (WHERE scene_id IS NULL) FROM fact
UNION ALL SELECT 'fact_measurement', 'observed_on', count(*) FILTER (WHERE observed_on IS NULL) FROM fact
UNION ALL SELECT 'fact_measurement', 'ndvi_mean', count(*) FILTER (WHERE ndvi_mean IS NULL) FROM fact
UNION ALL SELECT 'fact_measurement', 'observed_count', count(*) FILTER (WHERE observed_count IS NULL) FROM fact
UNION ALL SELECT 'vegetation_change', 'cell_idx', count(*) FILTER (WHERE cell_idx IS NULL) FROM change
UNION ALL SELECT 'vegetation_change', 'delta_summer', count(*) FILTER (WHERE delta_summer IS NULL) FROM change
)
UNION ALL
SELECT 'check_unique:' || table_name || '.' || column_name AS test_name, failures FROM (
SELECT 'cells' AS table_name, 'cell_idx' AS column_name,
       (SELECT count(*) FROM (SELECT cell_idx FROM cells_table WHERE cell_idx IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS failures
UNION ALL SELECT 'scenes', 'scene_id', (SELECT count(*) FROM (SELECT scene_id FROM manifest WHERE scene_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'dim_region', 'cell_idx', (SELECT count(*) FROM (SELECT cell_idx FROM dim_region WHERE cell_idx IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'dim_scene', 'scene_id', (SELECT count(*) FROM (SELECT scene_id FROM dim_scene WHERE scene_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'dim_date', 'date_day', (SELECT count(*) FROM (SELECT date_day FROM dim_date WHERE date_day IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'vegetation_change', 'cell_idx', (SELECT count(*) FROM (SELECT cell_idx FROM change WHERE cell_idx IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
)
UNION ALL
SELECT 'check_unique_combination:' || table_name || '.' || column_name AS test_name, failures FROM (
SELECT 'silver' AS table_name, 'scene_id,cell_idx' AS column_name,
       (SELECT count(*) FROM (SELECT scene_id, cell_idx FROM silver GROUP BY ALL HAVING count(*) > 1)) AS failures
UNION ALL SELECT 'fact_measurement', 'scene_id,cell_idx', (SELECT count(*) FROM (SELECT scene_id, cell_idx FROM fact GROUP BY ALL HAVING count(*) > 1))
UNION ALL SELECT 'cell_year_composite', 'cell_idx,year', (SELECT count(*) FROM (SELECT cell_idx, year FROM composite GROUP BY ALL HAVING count(*) > 1))
)
UNION ALL
SELECT 'check_range:' || table_name || '.' || column_name AS test_name, failures FROM (
SELECT 'dim_region' AS table_name, 'water_pct' AS column_name, count(*) FILTER (WHERE isnan(water_pct) OR water_pct < 0 OR water_pct > 100) AS failures FROM dim_region
UNION ALL SELECT 'dim_scene', 'declared_cloud_pct', count(*) FILTER (WHERE isnan(declared_cloud_pct) OR declared_cloud_pct < 0 OR declared_cloud_pct > 100) FROM dim_scene
UNION ALL SELECT 'dim_scene', 'measured_coverage_pct', count(*) FILTER (WHERE isnan(measured_coverage_pct) OR measured_coverage_pct < 0 OR measured_coverage_pct > 100) FROM dim_scene
UNION ALL SELECT 'fact_measurement', 'ndvi_mean', count(*) FILTER (WHERE isnan(ndvi_mean) OR ndvi_mean < -1 OR ndvi_mean > 1) FROM fact
UNION ALL SELECT 'fact_measurement', 'coverage_pct', count(*) FILTER (WHERE isnan(coverage_pct) OR coverage_pct < 0 OR coverage_pct > 100) FROM fact
UNION ALL SELECT 'fact_measurement', 'clear_pct', count(*) FILTER (WHERE isnan(clear_pct) OR clear_pct < 0 OR clear_pct > 100) FROM fact
UNION ALL SELECT 'vegetation_change', 'delta_summer', count(*) FILTER (WHERE isnan(delta_summer) OR delta_summer < -2 OR delta_summer > 2) FROM change
)
UNION ALL
SELECT 'check_relationships:' || table_name || '.' || column_name AS test_name, failures FROM (
SELECT 'fact_measurement' AS table_name, 'cell_idx' AS column_name,
       count(*) FILTER (WHERE cell_idx IS NOT NULL AND cell_idx NOT IN (SELECT cell_idx FROM dim_region WHERE cell_idx IS NOT NULL)) AS failures FROM fact
UNION ALL SELECT 'fact_measurement', 'scene_id',
       count(*) FILTER (WHERE scene_id IS NOT NULL AND scene_id NOT IN (SELECT scene_id FROM dim_scene WHERE scene_id IS NOT NULL)) FROM fact
UNION ALL SELECT 'fact_measurement', 'observed_on',
       count(*) FILTER (WHERE observed_on IS NOT NULL AND observed_on NOT IN (SELECT date_day FROM dim_date)) FROM fact
)
UNION ALL
SELECT 'check_accepted_values' AS test_name, count(*) AS failures FROM (
SELECT label, count(*) AS n_rows FROM change
WHERE label IS NOT NULL AND label NOT IN ('conversion', 'regional', 'rotation_or_stress', 'local_unclassified', 'stable')
GROUP BY label
)
UNION ALL
SELECT 'check_declared_nodata' AS test_name, count(*) AS failures FROM (
SELECT scene_id, declared_nodata_pct, round(100 - measured_coverage_pct, 2) AS measured_nodata_pct
FROM dim_scene WHERE abs((100 - measured_coverage_pct) - declared_nodata_pct) > 5
)
UNION ALL
SELECT 'check_freshness' AS test_name, count(*) AS failures FROM (
SELECT latest FROM (SELECT max(observed_on) AS latest FROM fact) WHERE latest < DATE '2027-01-10' - INTERVAL 14 DAY
)
UNION ALL
SELECT 'check_full_scene_cells' AS test_name, count(*) AS failures FROM (
SELECT d.scene_id, d.measured_coverage_pct, coalesce(o.observed_cells, 0) AS observed_cells,
       coalesce(e.expected_cells, 0) AS expected_cells
FROM dim_scene d JOIN scene_tiles t USING (scene_id)
LEFT JOIN (SELECT scene_id, count(*) AS observed_cells FROM silver WHERE observed_count > 0 GROUP BY scene_id) o
  USING (scene_id)
LEFT JOIN (SELECT h.tile, count(*) AS expected_cells FROM dim_region r JOIN hex_cells h USING (cell_idx)
           WHERE r.in_tile GROUP BY h.tile) e ON e.tile = t.tile
WHERE d.is_full_tile AND coalesce(o.observed_cells, 0) < 0.9 * coalesce(e.expected_cells, 0)
)
UNION ALL
SELECT 'check_latest_usable' AS test_name, count(*) AS failures FROM (
SELECT scene_id, observed_on, measured_clear_pct FROM dim_scene
WHERE observed_on = (SELECT max(observed_on) FROM dim_scene) AND measured_clear_pct < 10
)
UNION ALL
SELECT 'check_failed_stages' AS test_name, count(*) AS failures FROM (
SELECT ts AT TIME ZONE 'UTC' AS ts, run_id, deployment, stage FROM stage_runs
WHERE status = 'error' AND ts >= TIMESTAMPTZ '2027-01-01 00:00:00+00' - INTERVAL 7 DAY
)
UNION ALL
SELECT 'check_slow_stages' AS test_name, count(*) AS failures FROM (
SELECT s.ts AT TIME ZONE 'UTC' AS ts, s.run_id, s.deployment, s.stage, s.seconds, m.med_seconds
FROM stage_runs s
JOIN (SELECT deployment, stage, median(seconds) AS med_seconds FROM stage_runs WHERE status = 'ok' GROUP BY ALL) m
  USING (deployment, stage)
WHERE s.status = 'ok' AND s.ts >= TIMESTAMPTZ '2027-01-01 00:00:00+00' - INTERVAL 7 DAY
  AND s.seconds > 60 AND s.seconds > 3 * m.med_seconds
)
))
