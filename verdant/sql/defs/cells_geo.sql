-- Cell centres in degrees (inverse transverse Mercator, Krueger series to n^4) and planar areas.
SELECT cell_idx, cell_id, tile, lon, lat, area_km2 FROM (
  SELECT h.cell_idx, h.cell_id, h.tile,
         (CAST(substr(t.crs, 9, 2) AS INTEGER) * 6 - 183) + degrees(atan2(sinh(eta_p), cos(xi_p))) AS lon,
         degrees(chi + k.d1 * sin(2 * chi) + k.d2 * sin(4 * chi) + k.d3 * sin(6 * chi) + k.d4 * sin(8 * chi)) AS lat,
         abs(list_sum(list_transform(range(len(h.boundary)), lambda i:
              (h.boundary[i + 1].x - h.boundary[1].x) * (h.boundary[(i + 1) % len(h.boundary) + 1].y - h.boundary[1].y)
            - (h.boundary[(i + 1) % len(h.boundary) + 1].x - h.boundary[1].x) * (h.boundary[i + 1].y - h.boundary[1].y)))) / 2 / 1e6 AS area_km2
  FROM hex_cells h JOIN tile_transform t USING (tile)
  CROSS JOIN (
    SELECT n,
           n / 2 - 2 * n ^ 2 / 3 + 37 * n ^ 3 / 96 - n ^ 4 / 360 AS b1,
           n ^ 2 / 48 + n ^ 3 / 15 - 437 * n ^ 4 / 1440 AS b2,
           17 * n ^ 3 / 480 - 37 * n ^ 4 / 840 AS b3,
           4397 * n ^ 4 / 161280 AS b4,
           2 * n - 2 * n ^ 2 / 3 - 2 * n ^ 3 + 116 * n ^ 4 / 45 AS d1,
           7 * n ^ 2 / 3 - 8 * n ^ 3 / 5 - 227 * n ^ 4 / 45 AS d2,
           56 * n ^ 3 / 15 - 136 * n ^ 4 / 35 AS d3,
           4279 * n ^ 4 / 630 AS d4,
           6378137.0 / (1 + n) * (1 + n ^ 2 / 4 + n ^ 4 / 64) AS big_a
    FROM (SELECT (1 / 298.257223563) / (2 - 1 / 298.257223563) AS n)) k
  CROSS JOIN LATERAL (SELECT h.center_y / (0.9996 * k.big_a) AS xi, (h.center_x - 500000.0) / (0.9996 * k.big_a) AS eta) u
  CROSS JOIN LATERAL (
    SELECT u.xi - k.b1 * sin(2 * u.xi) * cosh(2 * u.eta) - k.b2 * sin(4 * u.xi) * cosh(4 * u.eta)
                - k.b3 * sin(6 * u.xi) * cosh(6 * u.eta) - k.b4 * sin(8 * u.xi) * cosh(8 * u.eta) AS xi_p,
           u.eta - k.b1 * cos(2 * u.xi) * sinh(2 * u.eta) - k.b2 * cos(4 * u.xi) * sinh(4 * u.eta)
                 - k.b3 * cos(6 * u.xi) * sinh(6 * u.eta) - k.b4 * cos(8 * u.xi) * sinh(8 * u.eta) AS eta_p) p
  CROSS JOIN LATERAL (SELECT asin(sin(p.xi_p) / cosh(p.eta_p)) AS chi) c)
