SELECT tile, measure, count(*) AS n_scenes, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS std,
       min(value) AS min, quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50,
       quantile_cont(value, 0.75) AS p75, max(value) AS max
FROM (SELECT tile, 'cloud_cover' AS measure, cloud_cover AS value FROM manifest
      UNION ALL SELECT tile, 'nodata_pct', nodata_pct FROM manifest)
GROUP BY tile, measure
