SELECT *, CAST(rank() OVER (ORDER BY delta_summer) AS INTEGER) AS loss_rank FROM (
  SELECT y.*, r.cell_id, r.lat, r.lon, c.neighbour_delta_summer, c.n_neighbours,
         y.delta_summer - c.neighbour_delta_summer AS local_excess,
         CASE WHEN y.delta_peak <= -0.2 AND y.peak_2026 < 0.35 AND y.delta_summer - c.neighbour_delta_summer <= -0.1
                   THEN 'conversion'
              WHEN y.delta_summer <= -0.1 AND c.neighbour_delta_summer <= -0.05 THEN 'regional'
              WHEN y.delta_summer <= -0.1 AND y.peak_2026 >= 0.5 THEN 'rotation_or_stress'
              WHEN y.delta_summer <= -0.1 THEN 'local_unclassified'
              ELSE 'stable' END AS label
  FROM yoy y JOIN dim_region r USING (cell_idx) LEFT JOIN context c USING (cell_idx))
