SELECT l.label, count(c.delta_summer) AS n_cells, median(c.delta_summer) AS median_delta,
       quantile_cont(c.delta_summer, 0.1) AS p10_delta
FROM (VALUES ('conversion'), ('regional'), ('rotation_or_stress'), ('local_unclassified'), ('stable'), ('all')) l(label)
LEFT JOIN (SELECT label, delta_summer FROM change UNION ALL SELECT 'all', delta_summer FROM change) c USING (label)
GROUP BY l.label
