import math
import os
from datetime import datetime

import duckdb
import pytest

from verdant.operators import grid, zonal
from verdant.sql import reference_query

from .blocks import chunk_rows, chunks_df, hexagon

TRANSFORM = {"a": 20.0, "b": 0.0, "c": 1000.0, "d": 0.0, "e": -20.0, "f": 2000.0}


def _headers(spark, scenes):
    rows = [(s, b, "h", "EPSG:32631", 5490, 5490, "uint16", 0.0, TRANSFORM, [], datetime(2026, 1, 1))
            for s in scenes for b in ("B03", "B04", "B08", "SCL")]
    from verdant.sources.tables import SCHEMAS
    return spark.createDataFrame(rows, SCHEMAS["raster_headers"])


def _cells(spark):
    from verdant.sources.tables import SCHEMAS
    side = 30.0
    w = side * math.sqrt(3)
    rows = []
    for idx, (q, r) in enumerate([(0, 0), (1, 0), (0, 1)]):
        cx = 1040.0 + q * w + r * w / 2
        cy = 1960.0 - r * 1.5 * side
        rows.append((100 + idx, f"cell{idx}", "T", q, r, cx, cy, side, hexagon(cx, cy, side)))
    return spark.createDataFrame(rows, SCHEMAS["hex_cells"])


def _contains(ring, x, y):
    crosses = [(ring[(k + 1) % 6]["x"] - ring[k]["x"]) * (y - ring[k]["y"])
               - (ring[(k + 1) % 6]["y"] - ring[k]["y"]) * (x - ring[k]["x"]) for k in range(6)]
    return all(c >= 0 for c in crosses) or all(c <= 0 for c in crosses)


def test_zone_raster_matches_brute_force(spark):
    chunks = chunks_df(spark, [chunk_rows("s", "T", b, 0, 0, [[1] * 8 for _ in range(8)]) for b in ("B04", "SCL")])
    cells = _cells(spark)
    got = {(r.px_row, r.px_col): r.cell_idx for r in grid.assign_pixels(chunks, _headers(spark, ["s"]), cells).collect()}
    assert len(got) == 64
    rings = {r.cell_idx: [dict(x=p.x, y=p.y) for p in r.boundary] for r in cells.collect()}
    for (row, col), cell in got.items():
        x, y = 1000.0 + 20.0 * (col + 0.5), 2000.0 - 20.0 * (row + 0.5)
        holders = [c for c, ring in rings.items() if _contains(ring, x, y)]
        assert cell == (min(holders) if holders else None)


def test_measurements_count_and_average_per_cell(spark):
    g = [[500] * 4 for _ in range(4)]
    red = [[100, 100, 0, 100], [100, 200, 100, 100], [100, 100, 100, 100], [100, 100, 100, 100]]
    nir = [[300] * 4 for _ in range(4)]
    scl = [[4, 9, 4, 4], [4, 6, 0, 4], [4, 4, 4, 4], [8, 4, 4, 4]]
    rows = [chunk_rows("s", "T", "B03", 0, 0, g), chunk_rows("s", "T", "B04", 0, 0, red),
            chunk_rows("s", "T", "B08", 0, 0, nir), chunk_rows("s", "T", "SCL", 0, 0, scl)]
    chunks = chunks_df(spark, rows)
    zones = grid.zone_blocks(chunks, _headers(spark, ["s"]), _cells(spark))
    scenes = spark.createDataFrame([("s", datetime(2025, 7, 1, 10))], "scene_id string, datetime timestamp")
    out = zonal.measure_scenes(chunks, zones, scenes).collect()
    zone = {(r.px_row, r.px_col): r.cell_idx for r in grid.assign_pixels(chunks, _headers(spark, ["s"]), _cells(spark)).collect()}
    for r in out:
        pix = [(i, j) for (i, j), c in zone.items() if c == r.cell_idx]
        obs = [(i, j) for i, j in pix if red[i][j] > 0 and scl[i][j] != 0]
        val = [(i, j) for i, j in obs if scl[i][j] in (4, 5, 6, 7)]
        assert (r.pixel_count, r.observed_count, r.valid_count) == (len(pix), len(obs), len(val))
        assert r.valid_count <= r.observed_count <= r.pixel_count
        nd = [(300 - red[i][j]) / (300 + red[i][j]) for i, j in val]
        if nd:
            assert abs(r.ndvi_mean - sum(nd) / len(nd)) < 1e-12
        else:
            assert r.ndvi_mean is None
        assert r.year_month == "2025-07"


def test_bands_are_shuffled_once(spark):
    chunks = chunks_df(spark, [chunk_rows("s", "T", band, 0, 0, [[4] * 4] * 4) for band in ("B03", "B04", "B08", "SCL")])
    zones = grid.zone_blocks(chunks, _headers(spark, ["s"]), _cells(spark))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as with a zone raster too large to broadcast
    try:
        plan = zonal.scene_cell_counts(chunks, zones)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    lines = plan.splitlines()
    aligned = next(i for i, line in enumerate(lines) if "SortAggregate(key=[scene_id" in line and "row0" in line)
    joined = max(i for i, line in enumerate(lines[:aligned]) if "SortMergeJoin" in line)
    assert not any("Exchange" in line for line in lines[joined:aligned])
