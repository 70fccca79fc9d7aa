SELECT cell_idx, min_by(scene_id, place) AS first_scene, min(observed_on) AS started_on, list(observed_on ORDER BY place)[3] AS confirmed_on,
       max(observed_on) AS last_low_on, count(*) AS n_low, avg(diff) AS mean_drop, max(place) = any_value(places) AS is_open
FROM (SELECT *, place - row_number() OVER (PARTITION BY cell_idx ORDER BY place) AS run
      FROM (SELECT *, row_number() OVER (PARTITION BY cell_idx ORDER BY observed_on, scene_id) AS place, count(*) OVER (PARTITION BY cell_idx) AS places
            FROM (SELECT a.cell_idx, a.scene_id, a.observed_on, any_value(a.ndvi_mean) - median(b.ndvi_mean) AS diff
                  FROM usable a JOIN usable b ON b.cell_idx = a.cell_idx
                   AND abs(date_diff('day', CAST(a.observed_on - INTERVAL 1 YEAR AS DATE), CAST(b.observed_on AS DATE))) <= 15
                  GROUP BY a.cell_idx, a.scene_id, a.observed_on))
      WHERE diff <= -0.1)
GROUP BY cell_idx, run HAVING count(*) >= 3
