"""The hexagonal analysis grid: cell geometry, the zone raster and neighbours.

Cells are listed per tile with their map-coordinate centre and boundary. The
zone raster gives every stored pixel position the cell whose closed hexagon
holds the pixel centre (the smaller cell id on a shared edge). It is built at
block level: block footprints and cell boxes meet in a bucketed equi-join,
so each block only tests the few cells that overlap it, and the result is
one array of cell ids per block origin, aligned with the band arrays.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from verdant.functions import geo
from verdant.operators import ranking
from verdant.sources.bronze import explode_pixels, on_shared_lines, scene_tiles

ORIGIN_KEY = ["tile", "row0", "col0", "height", "width"]
# Axial offsets (dq, dr) of the six ring-one neighbours of a hexagon.
RING_ONE = [(1, 0), (-1, 0), (0, 1), (0, -1), (1, -1), (-1, 1)]


def tile_transforms(chunks: DataFrame, headers: DataFrame) -> DataFrame:
    """One row per tile with landed headers: crs, raster size and affine transform.

    All headers of a tile share one transform; the smallest is taken so the
    choice is deterministic. One row per tile keeps this table small.
    """
    joined = headers.join(scene_tiles(chunks), "scene_id")
    pick = F.min(F.struct("crs", "transform", "width", "height"))
    out = joined.groupBy("tile").agg(pick.alias("h"))
    return out.select("tile", "h.crs", "h.transform", "h.width", "h.height")


def pixel_to_map(chunks: DataFrame, headers: DataFrame) -> DataFrame:
    """Map coordinates of the first pixel centre of every block origin."""
    origins = chunks.select("tile", "row0", "col0").distinct()
    joined = origins.join(F.broadcast(tile_transforms(chunks, headers)), "tile")
    x, y = geo.pixel_centre(F.col("transform"), F.col("row0"), F.col("col0"))
    return joined.select("tile", "row0", "col0", x.alias("x"), y.alias("y"))


def cell_lonlat(cells: DataFrame, transforms: DataFrame) -> DataFrame:
    """Cells of tiles with a transform, with the centre in degrees."""
    joined = cells.join(F.broadcast(transforms.select("tile", "crs")), "tile")
    lon, lat = geo.utm_to_lonlat(F.col("center_x"), F.col("center_y"), geo.utm_zone(F.col("crs")))
    return joined.select("*", lon.alias("lon"), lat.alias("lat"))


def reproject_points(cells: DataFrame, chunks: DataFrame, headers: DataFrame) -> DataFrame:
    return cell_lonlat(cells, tile_transforms(chunks, headers)).select("cell_idx", "lon", "lat")


def cell_geometry(cells: DataFrame, chunks: DataFrame, headers: DataFrame) -> DataFrame:
    """Centre in latitude/longitude and planar area in km² of every cell of a landed tile."""
    located = cell_lonlat(cells, tile_transforms(chunks, headers))
    return located.select("cell_idx", "cell_id", "lat", "lon",
                          (geo.polygon_area(F.col("boundary")) / F.lit(1e6)).alias("area_km2"))


def cells_covering(cells: DataFrame, chunks: DataFrame, headers: DataFrame, buffer_m: float = 5000.0) -> DataFrame:
    """Cells whose centre lies in their tile's footprint widened by ``buffer_m`` (edges included)."""
    t = tile_transforms(chunks, headers)
    tr = F.col("transform")
    x0, x1 = tr["c"], tr["c"] + tr["a"] * F.col("width")
    y0, y1 = tr["f"], tr["f"] + tr["e"] * F.col("height")
    box = t.select("tile", (F.least(x0, x1) - buffer_m).alias("min_x"), (F.greatest(x0, x1) + buffer_m).alias("max_x"),
                   (F.least(y0, y1) - buffer_m).alias("min_y"), (F.greatest(y0, y1) + buffer_m).alias("max_y"))
    joined = cells.join(F.broadcast(box), "tile")
    inside = (F.col("center_x").between(F.col("min_x"), F.col("max_x"))
              & F.col("center_y").between(F.col("min_y"), F.col("max_y")))
    return joined.where(inside).select("tile", "cell_idx")


def tile_grid(cells: DataFrame, chunks: DataFrame, headers: DataFrame, buffer_m: float = 5000.0, side_m: float = 100.0) -> DataFrame:
    """All hexagons whose centre lies in their tile's footprint widened by ``buffer_m``, whether listed in ``cells`` or not.

    The lattice goes on from the tile's listed cell with the smallest id; a tile without cells gets one of ``side_m``
    from its upper left corner. Returns tile, q, r, center_x, center_y, lon, lat and the id of the listed cell, if any.
    """
    tr = F.col("transform")
    known = cells.groupBy("tile").agg(F.min_by(F.struct("q", "r", "side_m", "center_x", "center_y"), "cell_idx").alias("o"))
    corner = F.struct(F.lit(0).alias("q"), F.lit(0).alias("r"), F.lit(side_m).alias("side_m"), tr["c"].alias("center_x"), tr["f"].alias("center_y"))
    tiles = tile_transforms(chunks, headers).join(known, "tile", "left").withColumn("o", F.coalesce("o", corner))
    x1, y1 = tr["c"] + tr["a"] * F.col("width"), tr["f"] + tr["e"] * F.col("height")
    bounds = [F.least(tr["c"], x1) - buffer_m, F.greatest(tr["c"], x1) + buffer_m, F.least(tr["f"], y1) - buffer_m, F.greatest(tr["f"], y1) + buffer_m]
    tiles = tiles.select("tile", "crs", "o", *[b.alias(n) for b, n in zip(bounds, ("min_x", "max_x", "min_y", "max_y"))])

    def steps(low, high, width):
        """Lattice steps from one before ``low`` to one after ``high``; the exact bounds are applied to the centres."""
        return F.explode(F.sequence(F.floor(low / width).cast("int") - 1, F.ceil(high / width).cast("int") + 1))

    o = F.col("o")
    rise, run = o["side_m"] * 1.5, o["side_m"] * F.lit(3 ** 0.5)
    lines = tiles.select("*", steps(F.col("min_y") - o["center_y"], F.col("max_y") - o["center_y"], rise).alias("dr"))
    lines = lines.repartition("tile", "dr")  # a tile has hundreds of lines, each with hundreds of cells
    shift = F.col("dr") / 2 * run
    places = lines.select("*", steps(F.col("min_x") - o["center_x"] - shift, F.col("max_x") - o["center_x"] - shift, run).alias("dq"))
    centres = places.select("tile", "crs", (o["q"] + F.col("dq")).alias("q"), (o["r"] + F.col("dr")).alias("r"),
                            (o["center_x"] + run * (F.col("dq") + F.col("dr") / 2)).alias("center_x"), (o["center_y"] + rise * F.col("dr")).alias("center_y"),
                            "min_x", "max_x", "min_y", "max_y")
    inside = centres.where(F.col("center_x").between(F.col("min_x"), F.col("max_x")) & F.col("center_y").between(F.col("min_y"), F.col("max_y")))
    lon, lat = geo.utm_to_lonlat(F.col("center_x"), F.col("center_y"), geo.utm_zone(F.col("crs")))
    listed = cells.groupBy("tile", "q", "r").agg(F.min("cell_idx").alias("cell_idx"))
    return inside.select("tile", "q", "r", "center_x", "center_y", lon.alias("lon"), lat.alias("lat")).join(
        listed, ["tile", "q", "r"], "left")


def dense_cell_index(cells: DataFrame) -> DataFrame:
    """Number cells 0..n-1 in ascending byte order of their text id (ids are unique)."""
    pos = ranking.sorted_positions(cells.select("cell_id"), ["cell_id"])
    return cells.join(pos, "cell_id").select("cell_idx", "cell_id", F.col("_start").alias("dense_idx"))


def hex_neighbours(cells: DataFrame) -> DataFrame:
    """Ring-one neighbour pairs of the same tile, in both directions, never a cell with itself."""
    offsets = F.array(*[F.struct(F.lit(dq).alias("dq"), F.lit(dr).alias("dr")) for dq, dr in RING_ONE])
    probes = cells.select("cell_idx", "tile", "q", "r", F.explode(offsets).alias("o")).select(
        "cell_idx", "tile", (F.col("q") + F.col("o.dq")).alias("q"), (F.col("r") + F.col("o.dr")).alias("r"))
    other = cells.select(F.col("cell_idx").alias("neighbour_idx"), "tile", "q", "r")
    pairs = probes.join(other, ["tile", "q", "r"]).where(F.col("cell_idx") != F.col("neighbour_idx"))
    return pairs.select("cell_idx", "neighbour_idx").distinct()


def _cell_boxes(cells: DataFrame) -> DataFrame:
    ext = geo.ring_extent(F.col("boundary"))
    return cells.select("cell_idx", "tile", "boundary", *[c.alias(n) for n, c in ext.items()])


def _bucket_sizes(boxes: DataFrame) -> DataFrame:
    """Per tile, a bucket edge no smaller than any cell's box, so a cell spans at most 2x2 buckets."""
    extent = F.greatest(F.col("max_x") - F.col("min_x"), F.col("max_y") - F.col("min_y"))
    return boxes.groupBy("tile").agg((F.max(extent) + F.lit(1.0)).alias("bucket"))


def _bucket_cells(lo_x, hi_x, lo_y, hi_y, size):
    bx = F.sequence(F.floor(lo_x / size), F.floor(hi_x / size))
    by = F.sequence(F.floor(lo_y / size), F.floor(hi_y / size))
    return F.flatten(F.transform(bx, lambda i: F.transform(by, lambda j: F.struct(i.alias("bx"), j.alias("by")))))


def zone_blocks(chunks: DataFrame, headers: DataFrame, cells: DataFrame) -> DataFrame:
    """The zone raster per block origin: ``cells`` = cell id of each block position (null: none).

    Origins and cells meet on (tile, bucket); per origin only the cells whose
    box overlaps the block's pixel centres are tested against the hexagons.
    Positions of a tile without raster headers have no cell.
    """
    transforms = F.broadcast(tile_transforms(chunks, headers).select("tile", "transform"))
    boxes = _cell_boxes(cells)
    sizes = F.broadcast(_bucket_sizes(boxes))
    origins = on_shared_lines(chunks.select(*ORIGIN_KEY).distinct()).distinct().join(transforms, "tile", "left").join(sizes, "tile", "left")
    tr = F.col("transform")
    cx0 = tr["c"] + tr["a"] * (F.col("col0") + 0.5)
    cx1 = tr["c"] + tr["a"] * (F.col("col0") + F.col("width") - 0.5)
    cy0 = tr["f"] + tr["e"] * (F.col("row0") + 0.5)
    cy1 = tr["f"] + tr["e"] * (F.col("row0") + F.col("height") - 0.5)
    origins = origins.select(*ORIGIN_KEY, "transform", "bucket",
                             F.least(cx0, cx1).alias("o_min_x"), F.greatest(cx0, cx1).alias("o_max_x"),
                             F.least(cy0, cy1).alias("o_min_y"), F.greatest(cy0, cy1).alias("o_max_y"))
    o_buckets = origins.where(F.col("bucket").isNotNull()).select(
        *ORIGIN_KEY, "o_min_x", "o_max_x", "o_min_y", "o_max_y",
        F.explode(_bucket_cells(F.col("o_min_x"), F.col("o_max_x"), F.col("o_min_y"), F.col("o_max_y"),
                                F.col("bucket"))).alias("b"))
    c_buckets = boxes.join(sizes, "tile").select(
        "tile", "cell_idx", "boundary", "min_x", "max_x", "min_y", "max_y",
        F.explode(_bucket_cells(F.col("min_x"), F.col("max_x"), F.col("min_y"), F.col("max_y"),
                                F.col("bucket"))).alias("b"))
    overlap = ((F.col("min_x") <= F.col("o_max_x")) & (F.col("max_x") >= F.col("o_min_x"))
               & (F.col("min_y") <= F.col("o_max_y")) & (F.col("max_y") >= F.col("o_min_y")))
    pairs = (o_buckets.join(c_buckets, ["tile", "b"]).where(overlap)
             .select(*ORIGIN_KEY, "cell_idx", "boundary").dropDuplicates([*ORIGIN_KEY, "cell_idx"]))
    ring = F.col("boundary")
    cand = F.struct("cell_idx", F.transform(ring, lambda p: p["x"]).alias("xs"), F.transform(ring, lambda p: p["y"]).alias("ys"))
    candidates = pairs.groupBy(*ORIGIN_KEY).agg(F.array_sort(F.collect_list(cand)).alias("cands"))
    with_cands = origins.join(candidates, ORIGIN_KEY, "left")
    cells = _holding_cells(F.col("row0"), F.col("col0"), F.col("height"), F.col("width"), tr["a"], tr["c"], tr["e"],
                           tr["f"], F.col("cands.cell_idx"), F.col("cands.xs"), F.col("cands.ys"))
    return with_cands.select(*ORIGIN_KEY, cells.alias("cells"))


@F.pandas_udf(T.ArrayType(T.LongType()))
def _holding_cells(row0: pd.Series, col0: pd.Series, height: pd.Series, width: pd.Series, a: pd.Series,
                   c: pd.Series, e: pd.Series, f: pd.Series, ids: pd.Series, xs: pd.Series,
                   ys: pd.Series) -> pd.Series:
    """Per block origin: the smallest candidate cell whose closed convex ring holds each pixel centre.

    Candidates arrive sorted by cell id, so the first ring that holds a centre
    names its cell. A centre is held when it is on the inner side of, or on,
    every edge: (x2 - x1) * (py - y1) - (y2 - y1) * (px - x1) has one sign.
    """
    out = []
    for k in range(len(row0)):
        h, w = int(height.iat[k]), int(width.iat[k])
        if ids.iat[k] is None:
            out.append([None] * (h * w))
            continue
        idx = np.arange(h * w)
        px = c.iat[k] + a.iat[k] * (col0.iat[k] + idx % w + 0.5)
        py = f.iat[k] + e.iat[k] * (row0.iat[k] + idx // w + 0.5)
        found = np.full(h * w, -1, dtype=np.int64)
        for cid, cx, cy in zip(ids.iat[k], xs.iat[k], ys.iat[k]):
            x1, y1 = np.asarray(cx, dtype=np.float64), np.asarray(cy, dtype=np.float64)
            # only free centres in the ring's box can be held by it
            near = np.flatnonzero((found < 0) & (px >= x1.min()) & (px <= x1.max()) & (py >= y1.min()) & (py <= y1.max()))
            x2, y2 = np.roll(x1, -1), np.roll(y1, -1)
            cross = (x2 - x1) * (py[near, None] - y1) - (y2 - y1) * (px[near, None] - x1)
            found[near[(cross >= 0).all(axis=1) | (cross <= 0).all(axis=1)]] = cid
        out.append([int(v) if v >= 0 else None for v in found])
    return pd.Series(out)


def assign_pixels(chunks: DataFrame, headers: DataFrame, cells: DataFrame) -> DataFrame:
    """One row per stored pixel position of a tile with the cell holding its centre (null: none)."""
    zones = zone_blocks(chunks, headers, cells)
    return explode_pixels(zones, ["cells"], ["tile"]).withColumnRenamed("cells", "cell_idx")


def cell_pixel_counts(zones: DataFrame) -> DataFrame:
    """Distinct stored positions held by each cell, and per tile the assigned share."""
    return (explode_pixels(zones, ["cells"], ["tile"]).where(F.col("cells").isNotNull())
            .groupBy(F.col("cells").alias("cell_idx")).agg(F.count(F.lit(1)).alias("pixels_in_tile")))


def water_scenes(ready: DataFrame, chunks: DataFrame) -> DataFrame:
    """Per tile, the ready scene with the least cloud, then earliest capture, then smallest id."""
    tiled = ready.select("scene_id", "cloud_cover", "datetime").join(scene_tiles(chunks), "scene_id")
    pick = F.min_by(F.col("scene_id"), F.struct("cloud_cover", "datetime", "scene_id"))
    return tiled.groupBy("tile").agg(pick.alias("scene_id"))


def cells_table(cells: DataFrame, chunks: DataFrame, headers: DataFrame, ready: DataFrame,
                zones: DataFrame | None = None) -> DataFrame:
    """Cell dimension source: geometry, pixels in the data and the water share of each cell.

    Every listed cell is kept, also without pixels; one in a tile without raster
    headers has no latitude and longitude. The water
    share is taken from one clear scene per tile: 100 * water pixels / pixels
    with a class, over the cell's class pixels in that scene.
    """
    from verdant.sources.bronze import latest_blocks

    zones = zones if zones is not None else zone_blocks(chunks, headers, cells)
    area = (geo.polygon_area(F.col("boundary")) / F.lit(1e6)).alias("area_km2")
    geometry = cells.select("cell_idx", "cell_id", area).join(reproject_points(cells, chunks, headers), "cell_idx", "left")
    counts = cell_pixel_counts(zones)
    water = F.broadcast(water_scenes(ready, chunks))
    scl = latest_blocks(on_shared_lines(chunks.join(water, ["scene_id", "tile"], "left_semi"), like=chunks), ["SCL"])
    scl_zone = scl.join(zones, ORIGIN_KEY).select("tile", "row0", "col0", "width", "pixel_values", "cells")
    px = explode_pixels(scl_zone, ["pixel_values", "cells"], ["tile"]).where(F.col("cells").isNotNull())
    shares = px.groupBy(F.col("cells").alias("cell_idx")).agg(
        (F.lit(100.0) * F.count_if(F.col("pixel_values") == 6)
         / F.nullif(F.count_if(F.col("pixel_values") != 0), F.lit(0))).alias("water_pct"))
    out = geometry.join(counts, "cell_idx", "left").join(shares, "cell_idx", "left")
    return out.select("cell_idx", "cell_id", "lat", "lon", "area_km2",
                      F.coalesce(F.col("pixels_in_tile"), F.lit(0)).cast("bigint").alias("pixels_in_tile"),
                      "water_pct")


def grid_summary(zones: DataFrame, cells: DataFrame, table: DataFrame) -> DataFrame:
    """Per tile with stored pixels: positions, assigned share, in-tile and land cells, pixels per cell."""
    px = explode_pixels(zones, ["cells"], ["tile"])
    per_tile = px.groupBy("tile").agg(
        F.count(F.lit(1)).alias("positions"),
        (F.lit(100.0) * F.count_if(F.col("cells").isNotNull()) / F.count(F.lit(1))).alias("assigned_pct"))
    in_tile = (table.where(F.col("pixels_in_tile") > 0).join(cells.select("cell_idx", "tile"), "cell_idx")
               .withColumn("pixels", F.col("pixels_in_tile").cast("double")))
    p = F.col("pixels")
    spread = in_tile.groupBy("tile").agg(
        F.count(F.lit(1)).alias("in_tile_cells"),
        F.count_if(F.coalesce(F.col("water_pct"), F.lit(100.0)) < 90).alias("land_cells"),
        F.min(p).alias("min_pixels"), F.max(p).alias("max_pixels"))
    quant = ranking.exact_quantiles(in_tile, "pixels", {"p25_pixels": 0.25, "p50_pixels": 0.5, "p75_pixels": 0.75},
                                    ["tile"])
    out = per_tile.join(spread, "tile", "left").join(quant, "tile", "left")
    return out.select("tile", "positions", "assigned_pct",
                      F.coalesce("in_tile_cells", F.lit(0)).cast("bigint").alias("in_tile_cells"),
                      F.coalesce("land_cells", F.lit(0)).cast("bigint").alias("land_cells"),
                      "min_pixels", "p25_pixels", "p50_pixels", "p75_pixels", "max_pixels")
