SELECT 'before' AS version, cell_idx, count(*) AS n_obs, count(*) FILTER (WHERE ndvi_mean < 0.3) AS n_low
FROM unmasked_fact WHERE observed_on BETWEEN DATE '2025-06-01' AND DATE '2025-08-31' GROUP BY cell_idx
UNION ALL
SELECT 'after', cell_idx, count(*), count(*) FILTER (WHERE ndvi_mean < 0.3)
FROM fact WHERE observed_on BETWEEN DATE '2025-06-01' AND DATE '2025-08-31' GROUP BY cell_idx
