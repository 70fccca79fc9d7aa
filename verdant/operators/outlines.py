"""Patches of lost vegetation as polygons, for a map layer.

Corners of the hexagonal lattice have whole-number names, so sides of different cells meet without comparing
coordinates. Each corner touches three cells. If one or two of them are in a patch, exactly one side of its outline arrives there
and one leaves, so every outline falls into closed rings.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdant.functions import geo
from verdant.operators.grid import tile_transforms

#: For each neighbour (dq, dr), the corners where the shared side starts and ends, counter-clockwise around the
#: cell. Corners are counted from the centre in steps of half a cell's width and half a side.
SIDES = {
    (1, 0): ((1, -1), (1, 1)),
    (0, 1): ((1, 1), (0, 2)),
    (-1, 1): ((0, 2), (-1, 1)),
    (-1, 0): ((-1, 1), (-1, -1)),
    (0, -1): ((-1, -1), (0, -2)),
    (1, -1): ((0, -2), (1, -1)),
}


def outline_sides(patches: DataFrame, cells: DataFrame) -> DataFrame:
    """Sides of the cells in ``patches`` (cell_idx, patch_id) that no other cell of the patch shares.

    Returns patch_id, tile, side_m, the names of the corners at which a side starts and ends, and x and y of the start.
    """
    placed = patches.select("cell_idx", "patch_id").join(cells.dropDuplicates(["cell_idx"]), "cell_idx")
    corner = lambda c: F.struct(F.lit(c[0]).alias("dx"), F.lit(c[1]).alias("dy"))
    sides = F.array(*[F.struct(F.lit(dq).alias("dq"), F.lit(dr).alias("dr"), corner(a).alias("a"), corner(b).alias("b")) for (dq, dr), (a, b) in SIDES.items()])
    each = placed.select("patch_id", "tile", "q", "r", "center_x", "center_y", "side_m", "boundary", F.explode(sides).alias("s"))
    each = each.withColumns({"over_q": F.col("q") + F.col("s.dq"), "over_r": F.col("r") + F.col("s.dr")})
    inside = placed.select("patch_id", "tile", F.col("q").alias("over_q"), F.col("r").alias("over_r"))
    outer = each.join(inside, ["patch_id", "tile", "over_q", "over_r"], "left_anti")
    name = lambda end: F.struct((2 * F.col("q") + F.col("r") + F.col(f"s.{end}.dx")).alias("i"), (3 * F.col("r") + F.col(f"s.{end}.dy")).alias("j"))
    x, y = F.col("center_x") + F.col("s.a.dx") * F.col("side_m") * (3 ** 0.5 / 2), F.col("center_y") + F.col("s.a.dy") * F.col("side_m") / 2
    # the listed boundary decides where the corner lies; the lattice only says which of its points is meant
    nearest = F.array_min(F.transform("boundary", lambda p: F.struct(F.hypot(p["x"] - x, p["y"] - y).alias("away"), p["x"].alias("x"), p["y"].alias("y"))))
    return outer.select("patch_id", "tile", "side_m", name("a").alias("start"), name("b").alias("end"), nearest.alias("p")).select(
        "patch_id", "tile", "side_m", F.col("start.i").alias("start_i"), F.col("start.j").alias("start_j"), F.col("end.i").alias("end_i"), F.col("end.j").alias("end_j"), "p.x", "p.y")


def _signed_area(ring: list[tuple]) -> float:
    """Twice the area inside a closed ring of lattice corners; negative if it runs clockwise."""
    return sum(a[0] * b[1] - b[0] * a[1] for a, b in zip(ring, ring[1:]))


def _polygon(sides: pd.DataFrame) -> pd.DataFrame:
    """The rings of one patch as well-known text."""
    follows = dict(zip(zip(sides["start_i"], sides["start_j"]), zip(sides["end_i"], sides["end_j"])))
    place = dict(zip(follows, (f"{lon:.9f} {lat:.9f}" for lon, lat in zip(sides["lon"], sides["lat"]))))
    rings = []
    while follows:
        ring = [next(iter(follows))]
        while ring[-1] in follows:
            ring.append(follows.pop(ring[-1]))
        rings.append(ring)
    rings.sort(key=_signed_area, reverse=True)  # only the outer ring runs counter-clockwise
    text = ", ".join("(" + ", ".join(place[c] for c in ring) + ")" for ring in rings)
    return pd.DataFrame({"patch_id": [sides["patch_id"].iloc[0]], "n_holes": [len(rings) - 1], "outline": [f"POLYGON ({text})"]})


def loss_outlines(change: DataFrame, patches: DataFrame, cells: DataFrame, chunks: DataFrame, headers: DataFrame) -> DataFrame:
    """One polygon in degrees per patch, with its cells, area, mean change, length of outline and holes.

    Only the sides on a patch's outline come together in one task, as they do in the polygon that is returned.
    """
    outer = outline_sides(patches, cells).join(F.broadcast(tile_transforms(chunks, headers).select("tile", "crs")), "tile")
    lon, lat = geo.utm_to_lonlat(F.col("x"), F.col("y"), geo.utm_zone(F.col("crs")))
    sides = outer.select("patch_id", "start_i", "start_j", "end_i", "end_j", lon.alias("lon"), lat.alias("lat"))
    polygons = sides.distinct().groupBy("patch_id").applyInPandas(_polygon, "patch_id long, n_holes long, outline string")
    lengths = outer.groupBy("patch_id").agg(F.sum("side_m").alias("outline_m"))
    measured = patches.select("cell_idx", "patch_id").join(change.select("cell_idx", "delta_summer"), "cell_idx").join(
        cells.dropDuplicates(["cell_idx"]).select("cell_idx", geo.polygon_area(F.col("boundary")).alias("area_m2")), "cell_idx")
    totals = measured.groupBy("patch_id").agg(
        F.count(F.lit(1)).alias("patch_cells"), (F.sum("area_m2") / 1e4).alias("area_ha"), F.avg("delta_summer").alias("mean_delta"))
    return totals.join(lengths, "patch_id").join(polygons, "patch_id").select(
        "patch_id", "patch_cells", "area_ha", "mean_delta", "outline_m", "n_holes", "outline")
