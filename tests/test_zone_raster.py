import math
import os

import numpy as np
from pyspark.sql import functions as F

from verdant.functions import geo
from verdant.operators import grid, zonal
from verdant.operators.zone_raster import outline_spans, zone_spans
from verdant.plans.warehouse import Warehouse
from verdant.plans.zone_store import ZoneStore
from verdant.sources.tables import SCHEMAS

from tests.blocks import hexagon

TRANSFORM_DDL = "tile string, crs string, transform struct<a: double, b: double, c: double, d: double, e: double, f: double>, width int, height int"


def tile(name, width=60, height=50, a=20.0, e=-20.0):
    return (name, "EPSG:32631", (a, 0.0, 1000.0, 0.0, e, 9000.0), width, height)


def cell(idx, name, ring):
    return (idx, f"cell-{idx}", name, 0, 0, 0.0, 0.0, 100.0, ring)


def holder(cells, name, x, y):
    """The smallest cell whose closed polygon holds a point, tested side by side."""
    for idx, _, own, *_, ring in sorted(cells):
        sides = [(q["x"] - p["x"]) * (y - p["y"]) - (q["y"] - p["y"]) * (x - p["x"]) for p, q in zip(ring, ring[1:] + ring[:1])]
        if own == name and (min(sides) >= 0 or max(sides) <= 0):
            return idx
    return None


def test_spans_cover_the_whole_grid_like_a_test_of_every_pixel(spark):
    side = 100.0
    lattice = [(1000 + side * math.sqrt(3) * (q + r / 2), 9000 - 1.5 * side * r) for r in range(8) for q in range(-4, 8)]
    cells = [cell(100 + 7 * k % 96, "A", hexagon(x, y, side)) for k, (x, y) in enumerate(lattice)]
    # squares whose sides run through pixel centres, one inside another, and a triangle
    square = lambda x, y, s: [{"x": x, "y": y}, {"x": x + s, "y": y}, {"x": x + s, "y": y - s}, {"x": x, "y": y - s}]
    cells += [cell(5, "B", square(1010.0, 8990.0, 200.0)), cell(4, "B", square(1210.0, 8990.0, 200.0)), cell(9, "B", square(1050.0, 8950.0, 40.0)),
              cell(3, "B", square(1090.0, 8910.0, 40.0)), cell(8, "B", [{"x": 1500.0, "y": 8500.0}, {"x": 1900.0, "y": 8900.0}, {"x": 1900.0, "y": 8120.0}]),
              cell(1, "no headers", square(1010.0, 8990.0, 200.0))]
    tiles = [tile("A"), tile("B", e=-10.0)]
    spans = zone_spans(spark.createDataFrame(cells, SCHEMAS["hex_cells"]), spark.createDataFrame(tiles, TRANSFORM_DDL)).collect()
    found = {}
    for s in spans:
        for col in range(s.first_col, s.last_col + 1):
            assert (s.tile, s.px_row, col) not in found
            found[s.tile, s.px_row, col] = s.cell_idx
        assert found.get((s.tile, s.px_row, s.first_col - 1)) != s.cell_idx
    expected = {(name, row, col): holder(cells, name, c + a * (col + 0.5), f + e * (row + 0.5))
                for name, _, (a, _, c, _, e, f), width, height in tiles for row in range(height) for col in range(width)}
    assert found == {k: v for k, v in expected.items() if v is not None}


def test_store_builds_each_grid_once(spark, work):
    cells = [cell(k, name, hexagon(1300.0 + 180 * k, 8700.0, 100.0)) for k, name in enumerate("AAB")]
    tiles = spark.createDataFrame([tile("A"), tile("B"), tile("empty")], TRANSFORM_DDL)
    store, table = ZoneStore(spark, work), spark.createDataFrame(cells, SCHEMAS["hex_cells"])
    assert store.read(table, tiles).count() == 0
    assert store.build_missing(table, tiles) == 3
    before = sorted(store.read(table, tiles).collect())
    assert store.build_missing(table, tiles) == 0 and {s.tile for s in before} == {"A", "B"}
    grown = spark.createDataFrame([*cells, cell(7, "B", hexagon(1300.0, 8700.0, 100.0))], SCHEMAS["hex_cells"])
    assert store.build_missing(grown, tiles) == 1  # only the tile whose grid changed
    assert {s.cell_idx for s in store.read(grown, tiles).collect()} == {0, 1, 2, 7}
    assert sorted(store.read(table, tiles).collect()) == before


def test_measuring_from_the_store_equals_measuring_from_blocks(spark, data_dir):
    w = Warehouse(spark, os.path.join(data_dir, "sf0.001"))
    rounded = lambda df: sorted(str([round(v, 9) if isinstance(v, float) else v for v in r]) for r in df.collect())
    assert rounded(zonal.measure_on_raster(w.chunks, w.zone_spans, w.ready)) == rounded(w.silver)


def test_projection_there_and_back(spark):
    points = spark.createDataFrame([(lon, lat) for lon in (0.0, 1.5, 3.0, 5.9) for lat in (0.1, 33.3, 48.45, 71.0, 83.0)], "lon double, lat double")
    there = points.select("*", *[c.alias(n) for c, n in zip(geo.lonlat_to_utm(F.col("lon"), F.col("lat"), F.lit(31)), "xy")])
    back = there.select("*", *[c.alias(n) for c, n in zip(geo.utm_to_lonlat(F.col("x"), F.col("y"), F.lit(31)), ("lon2", "lat2"))]).collect()
    assert all(abs(p.lon - p.lon2) < 1e-9 and abs(p.lat - p.lat2) < 1e-9 for p in back)  # a tenth of a millimetre
    # the central meridian lies at 500 km; a quarter of it measures 10,001,965.729 m
    x, y = spark.range(1).select(*geo.lonlat_to_utm(F.lit(3.0), F.lit(89.9999999999), F.lit(31))).first()
    assert abs(x - 500_000) < 1e-3 and abs(y - 0.9996 * 10_001_965.729) < 1e-2


def test_grid_goes_on_from_listed_cells(spark, data_dir):
    w = Warehouse(spark, os.path.join(data_dir, "sf0.001"))
    made = grid.tile_grid(w.cells, w.chunks, w.headers).persist()
    pairs = made.join(w.cells.select("cell_idx", F.col("center_x").alias("x"), F.col("center_y").alias("y")), "cell_idx").collect()
    assert len(pairs) == w.cells.count() and all(abs(p.x - p.center_x) < 0.01 and abs(p.y - p.center_y) < 0.01 for p in pairs)
    area = (5490 * 20 + 10_000) ** 2 / (1.5 * math.sqrt(3) * 100 ** 2)
    for n in made.groupBy("tile").count().collect():
        assert abs(n["count"] / area - 1) < 0.005
    fresh = grid.tile_grid(w.cells.limit(0), w.chunks, w.headers)  # a new tile starts at its corner
    corner = fresh.where("q = 0 and r = 0").join(w.transforms, "tile").collect()
    assert corner and all((c.center_x, c.center_y, c.cell_idx) == (c.transform.c, c.transform.f, None) for c in corner)
    made.unpersist()


def test_outline_may_be_concave(spark):
    corners = [(1100.0, 8900.0), (1900.0, 8900.0), (1900.0, 8200.0), (1500.0, 8750.0), (1100.0, 8200.0)]
    x, y = (F.array(*map(F.lit, axis)) for axis in zip(*corners))
    spans = outline_spans(spark.createDataFrame([tile("A")], TRANSFORM_DDL), x, y).collect()
    found = {(s.px_row, col) for s in spans for col in range(s.first_col, s.last_col + 1)}
    xs, ys = np.array(corners).T

    def inside(px, py):
        x2, y2 = np.roll(xs, -1), np.roll(ys, -1)
        cut = (ys > py) != (y2 > py)
        return (px < (x2 - xs)[cut] * (py - ys[cut]) / (y2 - ys)[cut] + xs[cut]).sum() % 2 == 1
    assert found == {(row, col) for row in range(50) for col in range(60) if inside(1000 + 20 * (col + 0.5), 9000 - 20 * (row + 0.5))}


def test_area_series_counts_pixels_of_an_area(spark, data_dir):
    """An area that is exactly one listed cell gives the cell's own measurements."""
    w = Warehouse(spark, os.path.join(data_dir, "sf0.001"))
    busiest = w.silver.groupBy("cell_idx").count().orderBy(F.desc("count"), "cell_idx").first().cell_idx
    ring = w.cells.where(F.col("cell_idx") == busiest).join(w.transforms, "tile").select("crs", F.explode("boundary").alias("p"))
    corners = ring.select(*geo.utm_to_lonlat(F.col("p.x"), F.col("p.y"), geo.utm_zone(F.col("crs")))).collect()
    series = zonal.area_series(w.chunks, w.ready, w.transforms, [tuple(c) for c in corners]).collect()
    own = {r.scene_id: r for r in w.silver.where(F.col("cell_idx") == busiest).collect()}
    assert {s.scene_id for s in series} == set(own)
    for s in series:
        r = own[s.scene_id]
        assert (s.observed_on, s.pixel_count, s.observed_count, s.valid_count) == (r.date, r.pixel_count, r.observed_count, r.valid_count)
        assert s.ndvi_mean == r.ndvi_mean or abs(s.ndvi_mean - r.ndvi_mean) < 1e-9
