"""Zonal statistics of scenes per hexagonal cell: the silver table.

Plan: the four bands of each block are gathered by one shuffle on the block
key (whole arrays move, pixels do not), joined with the zone raster block of
the same origin, exploded to pixels inside the task and reduced at once to
per-(scene, cell) partial aggregates. Only those small partials cross the
second shuffle. Scenes are selected before their blocks move.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdant.functions import geo, indices
from verdant.operators.grid import ORIGIN_KEY
from verdant.operators.zone_raster import block_zones, outline_spans
from verdant.sources.bronze import BLOCK_KEY, aligned_blocks, explode_pixels, on_shared_lines, scene_tiles
from verdant.sources.catalog import NEEDED_BANDS

SILVER_COLUMNS = ["scene_id", "date", "cell_idx", "ndvi_mean", "ndvi_std", "ndwi_mean", "pixel_count",
                  "observed_count", "valid_count", "coverage_pct", "clear_pct", "year_month"]
SILVER_DDL = ("scene_id string, date date, cell_idx bigint, ndvi_mean double, ndvi_std double, "
              "ndwi_mean double, pixel_count bigint, observed_count bigint, valid_count bigint, "
              "coverage_pct double, clear_pct double, year_month string")


def scene_dates(scenes: DataFrame) -> DataFrame:
    """(scene_id, date): the UTC capture date of each scene to measure."""
    return scenes.select("scene_id", F.to_date("datetime").alias("date"))


def scene_cell_counts(chunks: DataFrame, zones: DataFrame) -> DataFrame:
    """Per (scene, cell): pixel counts and index sums over the positions stored in all four bands.

    Blocks must be on the shared lines that ``zones`` was built on.
    """
    # The zones go to the blocks: one row per scene and place is small beside the four bands, which so move only once.
    places = chunks.where(F.col("band") == NEEDED_BANDS[0]).select(*BLOCK_KEY).distinct()
    joined = aligned_blocks(chunks).join(places.join(zones, ORIGIN_KEY), BLOCK_KEY)
    px = explode_pixels(joined, ["green", "red", "nir", "scl", "cells"], ["scene_id"])
    px = px.where(F.col("cells").isNotNull())
    observed = indices.observed_mask(F.col("green"), F.col("red"), F.col("nir"), F.col("scl"), F.lit(True))
    valid = indices.valid_mask(observed, F.col("scl"))
    ndvi = F.when(valid, indices.ndvi(F.col("red"), F.col("nir")))
    ndwi = F.when(valid, indices.ndwi(F.col("green"), F.col("nir")))
    return px.groupBy("scene_id", F.col("cells").alias("cell_idx")).agg(
        F.avg(ndvi).alias("ndvi_mean"), F.stddev_pop(ndvi).alias("ndvi_std"), F.avg(ndwi).alias("ndwi_mean"),
        F.count(F.lit(1)).alias("pixel_count"), F.count_if(observed).alias("observed_count"),
        F.count_if(valid).alias("valid_count"),
        F.avg(F.when(observed, indices.ndvi(F.col("red"), F.col("nir")))).alias("unmasked_ndvi"))


def finish_silver(counts: DataFrame, dates: DataFrame, unmasked: bool = False) -> DataFrame:
    """Attach capture dates (dropping unlisted scenes) and derive the coverage and clear shares.

    With ``unmasked``, the column unmasked_ndvi follows: the mean over all observed pixels, clouds included.
    """
    out = counts.join(dates, "scene_id")
    cov = F.lit(100.0) * F.col("observed_count") / F.col("pixel_count")
    clear = F.when(F.col("observed_count") > 0, F.lit(100.0) * F.col("valid_count") / F.col("observed_count"))
    return out.select(
        "scene_id", "date", F.col("cell_idx").cast("bigint").alias("cell_idx"),
        F.when(F.col("valid_count") > 0, F.col("ndvi_mean")).alias("ndvi_mean"),
        F.when(F.col("valid_count") > 0, F.col("ndvi_std")).alias("ndvi_std"),
        F.when(F.col("valid_count") > 0, F.col("ndwi_mean")).alias("ndwi_mean"),
        "pixel_count", "observed_count", "valid_count",
        indices.round_half_away(cov, 2).alias("coverage_pct"),
        indices.round_half_away(clear, 2).alias("clear_pct"),
        F.date_format("date", "yyyy-MM").alias("year_month"), *(["unmasked_ndvi"] if unmasked else []))


def measure_scenes(chunks: DataFrame, zones: DataFrame, scenes: DataFrame, unmasked: bool = False) -> DataFrame:
    """Silver rows for ``scenes`` (rows with scene_id and datetime, typically ready manifest scenes).

    Blocks of other scenes are dropped before any array moves. ``zones`` must be built on ``chunks``.
    With ``unmasked``, each row also has the mean NDVI without the class mask, from the same pass.
    """
    dates = scene_dates(scenes)
    wanted = chunks.join(dates.select("scene_id"), "scene_id", "left_semi")
    return finish_silver(scene_cell_counts(on_shared_lines(wanted, like=chunks), zones), dates, unmasked)


def measure_on_raster(chunks: DataFrame, spans: DataFrame, scenes: DataFrame) -> DataFrame:
    """Silver rows for ``scenes``, with cells from the stored zone raster; only these scenes' blocks are read.

    ``spans`` covers whole tiles, so blocks of any place and size find their cells without the other scenes' blocks.
    """
    dates = scene_dates(scenes)
    wanted = on_shared_lines(chunks.join(dates.select("scene_id"), "scene_id", "left_semi"))
    return finish_silver(scene_cell_counts(wanted, block_zones(spans, wanted)), dates)


def area_series(chunks: DataFrame, scenes: DataFrame, transforms: DataFrame, outline: list[tuple[float, float]]) -> DataFrame:
    """Vegetation and water indices over time inside an area outlined in degrees.

    ``outline`` lists the corners (lon, lat) of one polygon in order, in either direction. They are joined by straight lines
    in each tile's map coordinates; the pixels whose centres lie inside are measured like those of one large cell.
    Returns one row per scene with such a pixel. A tile that is not in a northern UTM zone has none.
    """
    zone = geo.utm_zone(F.col("crs"))
    corners = [geo.lonlat_to_utm(F.lit(lon), F.lit(lat), zone) for lon, lat in outline]
    x, y = (F.array(*axis) for axis in zip(*corners))
    spans = outline_spans(transforms.where(zone.isNotNull()), x, y)
    dates = scene_dates(scenes)
    wanted = on_shared_lines(chunks.join(dates.select("scene_id"), "scene_id", "left_semi"))
    zones = block_zones(spans, wanted)
    inside = wanted.join(zones.select(*ORIGIN_KEY), ORIGIN_KEY, "left_semi")  # before any array is shuffled
    rows = finish_silver(scene_cell_counts(inside, zones), dates).join(scene_tiles(inside), "scene_id")
    return rows.select("scene_id", "tile", F.col("date").alias("observed_on"), "pixel_count", "observed_count", "valid_count",
                       "ndvi_mean", "ndvi_std", "ndwi_mean")
