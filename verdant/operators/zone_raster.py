"""The zone raster as spans: stretches of pixels of one raster row that belong to the same cell.

A cell is a convex polygon, so it covers one stretch of each pixel row it crosses. The row's two crossings with the
polygon's sides give the stretch; only the pixels next to them are tested against the polygon, with the same test
as for stored blocks. The work grows with the cells' outlines, not with the pixels. Where stretches of neighbours
meet in a pixel centre on their shared side, the smaller cell id has it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from verdant.operators.grid import ORIGIN_KEY

SPAN_DDL = "tile string, px_row int, first_col int, last_col int, cell_idx bigint"
#: Raster rows settled by one task at a time.
STRIP_ROWS = 32
#: Width in pixels of the buckets in which blocks meet spans.
BUCKET = 64


def _holds(xs: np.ndarray, ys: np.ndarray, px: np.ndarray, py: np.ndarray) -> np.ndarray:
    """Whether each point is on the inner side of, or on, every side of its convex ring (one ring per row)."""
    x2, y2 = np.roll(xs, -1, axis=1), np.roll(ys, -1, axis=1)
    cross = (x2 - xs) * (py[:, None] - ys) - (y2 - ys) * (px[:, None] - xs)
    return (cross >= 0).all(axis=1) | (cross <= 0).all(axis=1)


def _cell_spans(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for cells in batches:
        if cells.empty:
            continue
        corners = max(map(len, cells["xs"]))
        # rings with fewer corners repeat their last one, which adds sides of no length
        xs, ys = (np.stack([np.pad(ring, (0, corners - len(ring)), mode="edge") for ring in cells[name]]) for name in ("xs", "ys"))
        a, c, e, f = (cells[name].to_numpy(float)[:, None] for name in "acef")
        rows = (ys - f) / e - 0.5
        first_row = np.clip(np.ceil(rows.min(axis=1) - 1e-6), 0, None).astype(np.int64)
        last_row = np.minimum(np.floor(rows.max(axis=1) + 1e-6), cells["height"] - 1).astype(np.int64).to_numpy()
        n_rows = np.maximum(last_row - first_row + 1, 0)
        cell = np.repeat(np.arange(len(cells)), n_rows)
        row = first_row[cell] + np.arange(len(cell)) - np.repeat(np.cumsum(n_rows) - n_rows, n_rows)
        xs, ys, a, c, e, f = (v[cell] for v in (xs, ys, a, c, e, f))
        y = (f + e * (row[:, None] + 0.5))
        level = np.clip(y, ys.min(axis=1, keepdims=True), ys.max(axis=1, keepdims=True))
        x2, y2 = np.roll(xs, -1, axis=1), np.roll(ys, -1, axis=1)
        crossed = (np.minimum(ys, y2) <= level) & (level <= np.maximum(ys, y2))
        at = (xs + (level - ys) / np.where(ys == y2, 1, y2 - ys) * (x2 - xs) - c) / a - 0.5
        low = np.where(crossed, at, np.inf).min(axis=1)
        high = np.where(crossed, at, -np.inf).max(axis=1)

        def outermost(start: np.ndarray, steps: tuple[int, int, int]) -> tuple[np.ndarray, np.ndarray]:
            """The first of three columns whose centre the cell holds, and whether there is one."""
            columns = start[:, None] + np.array(steps)
            held = np.stack([_holds(xs, ys, c[:, 0] + a[:, 0] * (col + 0.5), y[:, 0]) for col in columns.T], axis=1)
            return columns[np.arange(len(columns)), held.argmax(axis=1)], held.any(axis=1)

        first, any_first = outermost(np.ceil(low).astype(np.int64), (-1, 0, 1))
        last, any_last = outermost(np.floor(high).astype(np.int64), (1, 0, -1))
        first, last = np.maximum(first, 0), np.minimum(last, cells["width"].to_numpy()[cell] - 1)
        kept = any_first & any_last & (first <= last)
        yield pd.DataFrame({"tile": cells["tile"].to_numpy()[cell], "px_row": row, "first_col": first, "last_col": last,
                            "cell_idx": cells["cell_idx"].to_numpy()[cell]})[kept]


def _settled(strip: pd.DataFrame) -> pd.DataFrame:
    """Spans without overlaps, as long as possible: every pixel of the strip goes to its smallest cell."""
    strip = strip.sort_values("cell_idx", ascending=False)
    ids, cell = np.unique(strip["cell_idx"], return_inverse=True)
    top, width = strip["px_row"].min(), strip["last_col"].max() + 2  # an empty column ends each row
    pixels = np.full((strip["px_row"].max() - top + 1) * width + 1, -1, np.int64)
    length = (strip["last_col"] - strip["first_col"] + 1).to_numpy()
    start = ((strip["px_row"] - top) * width + strip["first_col"]).to_numpy()
    place = np.repeat(start - np.cumsum(length) + length, length) + np.arange(length.sum())
    pixels[place] = np.repeat(cell, length)  # of several cells the last written, the smallest, stays
    edges = np.flatnonzero(np.diff(pixels, prepend=-1))
    first, last = edges[:-1], edges[1:] - 1
    held = pixels[first] >= 0
    first, last = first[held], last[held]
    return pd.DataFrame({"tile": strip["tile"].iat[0], "px_row": top + first // width, "first_col": first % width,
                         "last_col": last % width, "cell_idx": ids[pixels[first]]})


def zone_spans(cells: DataFrame, transforms: DataFrame) -> DataFrame:
    """The zone raster over each tile's whole pixel grid (tile, px_row, first_col, last_col, cell_idx).

    ``transforms`` has one row per tile with its raster size and transform; cells of other tiles are left out.
    Pixels without a cell have no span.
    """
    placed = cells.select("tile", "cell_idx", F.transform("boundary", lambda p: p["x"]).alias("xs"), F.transform("boundary", lambda p: p["y"]).alias("ys"))
    placed = placed.join(transforms.select("tile", "width", "height", *[F.col("transform")[k].alias(k) for k in "acef"]), "tile")
    spans = placed.mapInPandas(_cell_spans, SPAN_DDL)
    strip = F.floor(F.col("px_row") / STRIP_ROWS).alias("strip")
    return spans.groupBy("tile", strip).applyInPandas(_settled, SPAN_DDL)


@F.pandas_udf(T.ArrayType(T.LongType()))
def _painted(height: pd.Series, width: pd.Series, spans: pd.Series) -> pd.Series:
    """Cell ids of each block position from spans (row, first and last column within the block, cell)."""
    out = []
    for h, w, parts in zip(height, width, spans):
        cells = np.full((h, w), None)
        for part in parts:
            cells[part["row"], part["first"]:part["last"] + 1] = part["cell_idx"]
        out.append(cells.ravel())
    return pd.Series(out)


def block_zones(spans: DataFrame, origins: DataFrame) -> DataFrame:
    """The zone raster per block: ``cells`` = cell id of each position (null: none), for blocks that meet a cell.

    ``origins`` has the place and size of blocks, which need not lie on any lattice.
    """
    blocks = origins.select(*ORIGIN_KEY).distinct()
    last_col, last_row = F.col("col0") + F.col("width") - 1, F.col("row0") + F.col("height") - 1

    def buckets(first, last):
        return F.explode(F.sequence(F.floor(first / BUCKET), F.floor(last / BUCKET))).alias("bucket")

    lines = blocks.select("*", F.explode(F.sequence("row0", last_row)).alias("px_row")).select("*", buckets(F.col("col0"), last_col))
    parts = lines.join(spans.select("*", buckets(F.col("first_col"), F.col("last_col"))), ["tile", "px_row", "bucket"]).where(
        (F.col("first_col") <= last_col) & (F.col("last_col") >= F.col("col0")))
    part = F.struct((F.col("px_row") - F.col("row0")).alias("row"), F.greatest(F.col("first_col") - F.col("col0"), F.lit(0)).alias("first"),
                    F.least(F.col("last_col") - F.col("col0"), F.col("width") - 1).alias("last"), "cell_idx")
    # a block has no more spans than pixels
    return parts.groupBy(*ORIGIN_KEY).agg(F.collect_list(part).alias("parts")).select(
        *ORIGIN_KEY, _painted("height", "width", "parts").alias("cells"))


@F.pandas_udf(T.ArrayType(T.StructType([T.StructField(c, T.IntegerType()) for c in ("px_row", "first_col", "last_col")])))
def _outline_spans(xs: pd.Series, ys: pd.Series, a: pd.Series, c: pd.Series, e: pd.Series, f: pd.Series,
                   height: pd.Series, width: pd.Series) -> pd.Series:
    """Stretches of pixels whose centres lie inside a simple polygon, convex or not."""
    out = []
    for x1, y1, a, c, e, f, h, w in zip(xs, ys, a, c, e, f, height, width):
        x2, y2 = np.roll(x1, -1), np.roll(y1, -1)
        rows = (y1 - f) / e - 0.5
        spans = []
        for row in range(max(0, int(np.ceil(rows.min()))), min(h - 1, int(np.floor(rows.max()))) + 1):
            y = f + e * (row + 0.5)
            crossed = (y1 <= y) != (y2 <= y)
            at = np.sort(((x1 + (y - y1) / np.where(crossed, y2 - y1, 1) * (x2 - x1))[crossed] - c) / a - 0.5)
            for low, high in zip(at[::2], at[1::2]):
                first, last = max(0, int(np.ceil(low))), min(w - 1, int(np.floor(high)))
                if first <= last:
                    spans.append({"px_row": row, "first_col": first, "last_col": last})
        out.append(spans)
    return pd.Series(out)


def outline_spans(transforms: DataFrame, x, y) -> DataFrame:
    """Spans of one outlined area on every tile, with cell_idx 0; ``x`` and ``y`` are its corners in map units."""
    tr = F.col("transform")
    spans = _outline_spans(x, y, tr["a"], tr["c"], tr["e"], tr["f"], "height", "width")
    return transforms.select("tile", F.inline(spans)).withColumn("cell_idx", F.lit(0).cast("bigint"))
