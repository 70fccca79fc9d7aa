SELECT label, count(*) AS n_rows FROM change
WHERE label IS NOT NULL AND label NOT IN ('conversion', 'regional', 'rotation_or_stress', 'local_unclassified', 'stable')
GROUP BY label
