from datetime import date

import numpy as np

from verdant.operators.land_types import MONTHS, land_types

SCHEMA = "cell_idx long, observed_on date, ndvi_mean double"
SHAPES = np.array([[0.8, 0.85, 0.85, 0.8, 0.75], [0.5, 0.8, 0.9, 0.4, 0.3], [0.7, 0.6, 0.3, 0.3, 0.5], [0.4, 0.4, 0.45, 0.4, 0.4], [0.1, 0.12, 0.1, 0.11, 0.1]])


def readings(curves):
    """Three readings a month around each value, of which the middle one is the median."""
    return [(cell, date(2025, month, 5 + i), float(value + shift)) for cell, curve in enumerate(curves)
            for month, value in zip(MONTHS, curve) for i, shift in enumerate((0.0, -0.2, 0.05))]


def test_types_follow_the_shape_of_the_season(spark):
    rng = np.random.default_rng(4)
    kind = rng.integers(0, 5, 120)
    rows = readings(SHAPES[kind] + rng.normal(0, 0.01, (120, 5)))
    rows += [(500, date(2025, 5, 5), 0.5), (501, date(2026, 7, 5), 0.5)]
    found = {r.cell_idx: r for r in land_types(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert sorted(found) == list(range(120))
    order = np.argsort(np.argsort(-SHAPES.mean(axis=1))) + 1
    assert [found[i].land_type for i in range(120)] == order[kind].tolist()
    assert found[0].may == next(v for c, d, v in rows if c == 0 and d == date(2025, 5, 5))


def test_fewer_curves_than_types(spark):
    found = land_types(spark.createDataFrame(readings(SHAPES[[0, 0, 4, 3, 4]]), SCHEMA)).collect()
    assert {r.cell_idx: r.land_type for r in found} == {0: 1, 1: 1, 2: 3, 3: 2, 4: 3}
    assert {r.land_type for r in land_types(spark.createDataFrame(readings(SHAPES[[1, 1]]), SCHEMA)).collect()} == {1}
    assert land_types(spark.createDataFrame([], SCHEMA)).count() == 0
