"""Builders of small input tables for tests."""

from datetime import datetime

from verdant.sources.tables import SCHEMAS

T0 = datetime(2026, 1, 1)


def chunk_rows(scene, tile, band, row0, col0, grid, landed=T0):
    h, w = len(grid), len(grid[0])
    values = [v for row in grid for v in row]
    return (scene, tile, band, row0, col0, h, w, values, landed)


def chunks_df(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["band_chunks"])


def hexagon(cx, cy, side):
    """Pointy-top hexagon ring around (cx, cy)."""
    import math

    return [{"x": cx + side * math.cos(math.radians(30 + 60 * k)), "y": cy + side * math.sin(math.radians(30 + 60 * k))}
            for k in range(6)]
