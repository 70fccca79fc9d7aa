from datetime import date
from itertools import combinations

import numpy as np
import pytest

from verdant.operators.haze import haze_scenes
from verdant.operators.outlines import SIDES, _polygon, outline_sides
from verdant.operators.significance import adjusted_p_values, fall_test

SIDE = 100.0


def hexagons(spark, places):
    """Regular cells of one tile, with ids in the order of ``places``."""
    rows = []
    for i, (q, r) in enumerate(places):
        x, y = SIDE * 3 ** 0.5 * (q + r / 2), SIDE * 1.5 * r
        ring = [(x + SIDE * float(np.sin(k * np.pi / 3)), y + SIDE * float(np.cos(k * np.pi / 3))) for k in range(6)]
        rows.append((i, "t", q, r, x, y, SIDE, ring))
    return spark.createDataFrame(rows, "cell_idx long, tile string, q int, r int, center_x double, center_y double, side_m double, boundary array<struct<x: double, y: double>>")


def rings_of(sides):
    text = _polygon(sides.rename(columns={"x": "lon", "y": "lat"}))
    rings = [[tuple(map(float, p.split())) for p in ring.split(", ")] for ring in text["outline"][0][len("POLYGON (("):-2].split("), (")]
    areas = [sum(a[0] * b[1] - b[0] * a[1] for a, b in zip(ring, ring[1:])) / 2 for ring in rings]
    return text["n_holes"][0], rings, areas


def test_outline_of_a_ring_of_cells_has_a_hole(spark):
    cells = hexagons(spark, list(SIDES) + [(5, 5)])
    patches = spark.createDataFrame([(i, 0) for i in range(6)] + [(6, 6)], "cell_idx long, patch_id long")
    sides = outline_sides(patches, cells).toPandas()
    one = 1.5 * 3 ** 0.5 * SIDE ** 2
    holes, rings, areas = rings_of(sides[sides.patch_id == 0])
    assert holes == 1 and [len(r) for r in rings] == [19, 7] and all(r[0] == r[-1] for r in rings)
    assert np.allclose(areas, [7 * one, -one])
    holes, rings, areas = rings_of(sides[sides.patch_id == 6])
    assert holes == 0 and len(rings[0]) == 7 and np.allclose(areas, [one])


@pytest.mark.parametrize("earlier, later", [([0.8, 0.7, 0.9, 0.75], [0.5, 0.4, 0.6, 0.7]), ([0.5, 0.5, 0.6], [0.5, 0.6, 0.6, 0.4]), ([0.1], [0.2, 0.2])])
def test_fall_is_counted_over_all_divisions(earlier, later):
    pooled, n = earlier + later, len(earlier)
    fall = lambda a, b: sum((y < x) + 0.5 * (y == x) for x in a for y in b)
    falls = [fall([pooled[i] for i in chosen], [pooled[i] for i in range(len(pooled)) if i not in chosen]) for chosen in combinations(range(len(pooled)), n)]
    change, p = fall_test(np.array(earlier), np.array(later))
    assert p == pytest.approx(np.mean([f >= fall(earlier, later) for f in falls]), abs=1e-12)
    assert change == pytest.approx(np.median([y - x for x in earlier for y in later]))


def test_adjusted_p_values(spark):
    values = np.random.default_rng(3).choice([0.001, 0.004, 0.01, 0.02, 0.2, 0.21, 0.5, 0.9, 1.0], 300, p=[0.02, 0.02, 0.05, 0.01, 0.1, 0.2, 0.2, 0.2, 0.2]).tolist()
    bound = {p: len(values) * p / sum(v <= p for v in values) for p in values}
    found = {r.p_value: r.adjusted_p for r in adjusted_p_values(spark.createDataFrame([(v,) for v in values], "p_value double")).collect()}
    assert found == pytest.approx({p: min(1.0, *(b for q, b in bound.items() if q >= p)) for p in bound})


def test_a_hazy_scene_lies_below_its_neighbours(spark):
    days = [date(2025, 6, 1), date(2025, 6, 5), date(2025, 6, 11), date(2025, 6, 11), date(2025, 6, 11)]
    rows = [(cell, f"s{i}", day, value) for cell in range(3) for i, (day, value) in enumerate(zip(days, (0.5, 0.3 - cell / 10, 0.8, 0.7, 0.6)))]
    found = {r.scene_id: r for r in haze_scenes(spark.createDataFrame(rows, "cell_idx long, scene_id string, observed_on date, ndvi_mean double")).collect()}
    assert sorted(found) == ["s1", "s2", "s3"]
    # the line from 0.5 to 0.8 over ten days is at 0.62 after four
    assert found["s1"].compared_cells == 3 and found["s1"].median_residual == pytest.approx(0.2 - 0.62)
    assert found["s3"].median_residual == pytest.approx(0.0)
