"""Landed bronze: square blocks of one band of one scene.

A block row holds ``height * width`` pixel values in row-major order; element
``i`` is pixel ``(row0 + i div width, col0 + i mod width)``. A block may be
landed again later, whole or in part and in blocks of another size; for each
pixel the latest landing wins. Jobs first cut blocks along the lines that all
blocks of a tile share, after which two blocks are either in the same place or
apart. Landings are then resolved and bands aligned at block level, so arrays
move through at most one shuffle and individual pixels are never shuffled.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from verdant.sources import storage
from verdant.sources.catalog import NEEDED_BANDS

BLOCK_KEY = ["scene_id", "tile", "row0", "col0", "height", "width"]
# Band roles in the measurement: green, red, near infrared and scene class.
BAND_ROLES = {"B03": "green", "B04": "red", "B08": "nir", "SCL": "scl"}


def on_shared_lines(blocks: DataFrame, like: DataFrame | None = None) -> DataFrame:
    """``blocks`` cut wherever a block of the same tile begins or ends, so that no two overlap in part.

    Where all blocks of a tile lie on one lattice nothing is cut. ``like`` names the blocks that set the lines (by
    default ``blocks``): a part of a table must be cut like the whole to meet what was derived from it. Works with or
    without ``pixel_values``. The lines are broadcast: one row per tile, with no more numbers than its raster has lines.
    """
    def edges(start, size):
        return F.array_sort(F.array_union(F.collect_set(start), F.collect_set(F.col(start) + F.col(size))))

    lines = (blocks if like is None else like).groupBy("tile").agg(
        edges("row0", "height").alias("_rows"), edges("col0", "width").alias("_cols"))

    def parts(found, start, size):
        """Start and size of each part of a block along one axis."""
        first, last = F.col(start), F.col(start) + F.col(size)
        starts = F.filter(found, lambda x: (x >= first) & (x < last))
        ends = F.filter(found, lambda x: (x > first) & (x <= last))
        whole = F.array(F.struct(first.alias("start"), F.col(size).alias("size")))
        return F.coalesce(F.zip_with(starts, ends, lambda a, b: F.struct(a.alias("start"), (b - a).alias("size"))), whole)

    cut = blocks.join(F.broadcast(lines), "tile", "left").withColumn("_r", F.explode(parts("_rows", "row0", "height")))
    cut = cut.withColumn("_c", F.explode(parts("_cols", "col0", "width")))
    placed = {"row0": F.col("_r.start"), "col0": F.col("_c.start"), "height": F.col("_r.size"), "width": F.col("_c.size")}
    if "pixel_values" in blocks.columns:
        whole = (F.col("_r.size") == F.col("height")) & (F.col("_c.size") == F.col("width"))
        top, left = F.col("_r.start") - F.col("row0"), F.col("_c.start") - F.col("col0")
        lines_of_part = F.transform(F.sequence(top, top + F.col("_r.size") - 1), lambda r: F.slice(
            "pixel_values", r * F.col("width") + left + 1, F.col("_c.size")))
        # in a step of its own, as the final select gives width a new meaning
        cut = cut.withColumn("pixel_values", F.when(whole, F.col("pixel_values")).otherwise(F.flatten(lines_of_part)))
    return cut.select(*[placed[c].alias(c) if c in placed else c for c in blocks.columns])


def latest_blocks(chunks: DataFrame, bands: list[str] | None = None) -> DataFrame:
    """One row per (block, band): the pixel values of its latest landing. Blocks must be on shared lines.

    The latest landing is chosen partially inside each task before the
    shuffle, so a block landed many times (even a third of all rows) is
    reduced where it is read and never sent whole to one task.
    """
    if bands is not None:
        chunks = chunks.where(F.col("band").isin(*bands))
    latest = F.max_by(F.col("pixel_values"), F.col("landed_at"))
    return chunks.groupBy(*BLOCK_KEY, "band").agg(latest.alias("pixel_values"))


def aligned_blocks(chunks: DataFrame, bands: list[str] | None = None) -> DataFrame:
    """Blocks holding every requested band, one array column per band role. Blocks must be on shared lines.

    One scan and one grouping on the block key serve all bands. Each task first
    keeps the latest landing of each band, so a block landed many times never
    reaches one task whole.
    """
    bands = bands or NEEDED_BANDS

    def latest(band):
        here = F.col("band") == band
        return F.max_by(F.when(here, F.col("pixel_values")), F.when(here, F.col("landed_at"))).alias(BAND_ROLES.get(band, band))

    blocks = chunks.where(F.col("band").isin(*bands)).groupBy(*BLOCK_KEY).agg(*[latest(b) for b in bands])
    return blocks.dropna(subset=[BAND_ROLES.get(b, b) for b in bands])


def latest_summaries(chunks: DataFrame, summary, bands: list[str] | None = None) -> DataFrame:
    """Per (block, band): ``summary`` (a column computed from the block's arrays) of its latest landing.

    Blocks must be on shared lines. The summary is computed where the block is read, so only summaries cross
    the shuffle that picks each block's latest landing, never the arrays.
    Copies of one landing share ``landed_at`` and values, so any copy serves.
    """
    if bands is not None:
        chunks = chunks.where(F.col("band").isin(*bands))
    rows = chunks.select(*BLOCK_KEY, "band", "landed_at", summary.alias("_s"))
    latest = rows.groupBy(*BLOCK_KEY, "band").agg(F.max_by(F.col("_s"), F.col("landed_at")).alias("summary"))
    return latest


def explode_pixels(blocks: DataFrame, value_cols: list[str], keep: list[str]) -> DataFrame:
    """Pixel rows of blocks: ``keep`` columns, ``px_row``, ``px_col`` and one column per value array."""
    zipped = F.arrays_zip(*[F.col(c) for c in value_cols])
    exploded = blocks.select(*keep, "row0", "col0", "width", F.posexplode(zipped).alias("_i", "_v"))
    return exploded.select(
        *keep,
        (F.col("row0") + F.floor(F.col("_i") / F.col("width")).cast("int")).alias("px_row"),
        (F.col("col0") + F.pmod(F.col("_i"), F.col("width"))).alias("px_col"),
        *[F.col("_v")[c].alias(c) for c in value_cols])


def band_pixels(chunks: DataFrame, bands: list[str] | None = None) -> DataFrame:
    """(scene_id, tile, band, px_row, px_col, value) of the latest landing of every block."""
    blocks = latest_blocks(on_shared_lines(chunks), bands)
    return explode_pixels(blocks, ["pixel_values"], ["scene_id", "tile", "band"]).withColumnRenamed(
        "pixel_values", "value")


def complete_scenes(chunks: DataFrame, bands: list[str] | None = None) -> DataFrame:
    """Scenes with at least one block of every needed band (block arrays are not read)."""
    bands = bands or NEEDED_BANDS
    present = chunks.where(F.col("band").isin(*bands)).groupBy("scene_id").agg(
        F.count_distinct("band").alias("_bands"))
    return present.where(F.col("_bands") == len(bands)).select("scene_id")


def scene_tiles(chunks: DataFrame) -> DataFrame:
    """The tile of every landed scene, from its blocks."""
    return chunks.select("scene_id", "tile").distinct()


def ready_scenes(manifest: DataFrame, chunks: DataFrame) -> DataFrame:
    """Manifest scenes whose bronze holds every needed band."""
    return manifest.join(complete_scenes(chunks), "scene_id", "left_semi")


def ingest_plan(manifest: DataFrame, chunks: DataFrame, start="2025-01-01T00:00:00Z",
                end="2027-01-01T00:00:00Z", bands: list[str] | None = None) -> DataFrame:
    """For each manifest scene of ``[start, end)`` and needed band: 'write' or 'skip'.

    A band is skipped when bronze already holds a block of it, so a rerun
    writes nothing.
    """
    from verdant.sources.catalog import interval

    bands = bands or NEEDED_BANDS
    scenes = manifest.where(interval(F.col("datetime"), start, end)).select("scene_id")
    wanted = scenes.select("scene_id", F.explode(F.array(*[F.lit(b) for b in bands])).alias("band"))
    landed = chunks.where(F.col("band").isin(*bands)).select("scene_id", "band").distinct().withColumn(
        "_landed", F.lit(True))
    plan = wanted.join(landed, ["scene_id", "band"], "left")
    return plan.select("scene_id", "band",
                       F.when(F.col("_landed"), "skip").otherwise("write").alias("action"))


def mark_unpublished(plan: DataFrame, source_blocks: DataFrame) -> DataFrame:
    """``plan`` with action 'missing' for bands to write that the source has no block of."""
    published = source_blocks.select("scene_id", "band").distinct().withColumn("_published", F.lit(True))
    missing = (F.col("action") == "write") & F.col("_published").isNull()
    return plan.join(published, ["scene_id", "band"], "left").select(
        "scene_id", "band", F.when(missing, "missing").otherwise(F.col("action")).alias("action"))


def ingest_summary(plan: DataFrame) -> DataFrame:
    """Totals of an ingest plan; always one row."""
    return plan.agg(F.count_distinct("scene_id").alias("scenes"),
                    F.count_if(F.col("action") == "write").alias("bands_written"),
                    F.count_if(F.col("action") == "skip").alias("bands_skipped"))


@F.pandas_udf(T.ArrayType(T.IntegerType()))
def _halved_values(values: pd.Series, height: pd.Series, width: pd.Series) -> pd.Series:
    """2x2 means of the non-zero values of even-sized blocks, rounded half to even; all-zero gives 0."""
    out = []
    for vals, h, w in zip(values, height, width):
        a = np.asarray(vals, dtype=np.int64).reshape(h // 2, 2, w // 2, 2)
        total = a.sum(axis=(1, 3))
        stored = (a != 0).sum(axis=(1, 3))
        out.append(np.where(stored > 0, np.rint(total / np.maximum(stored, 1)), 0).astype(np.int32).ravel())
    return pd.Series(out)


def halve_blocks(blocks: DataFrame) -> DataFrame:
    """Blocks with even origin and size halved: 20 m blocks from 10 m ones, or 2x2 cells of a band.

    Each output value is the mean of the non-zero pixels of a 2x2 cell,
    rounded half to even; a cell of nodata stays 0. The arithmetic runs on
    Arrow batches of whole blocks with NumPy.
    """
    halved = blocks.withColumn("_halved", _halved_values("pixel_values", "height", "width"))
    return halved.select(
        *[c for c in blocks.columns if c not in ("row0", "col0", "height", "width", "pixel_values")],
        F.floor(F.col("row0") / 2).cast("int").alias("row0"), F.floor(F.col("col0") / 2).cast("int").alias("col0"),
        F.floor(F.col("height") / 2).cast("int").alias("height"), F.floor(F.col("width") / 2).cast("int").alias("width"),
        F.col("_halved").alias("pixel_values"))


def land_bands(plan: DataFrame, source_blocks: DataFrame, bronze_root: str,
               ten_metre_bands: tuple = ()) -> DataFrame:
    """Land the (scene, band) pairs a plan marks 'write' into the bronze store.

    ``source_blocks`` holds the scenes' blocks as published; bands listed in
    ``ten_metre_bands`` are halved to 20 m first (the class band never is).
    Rows are appended, so bands already landed are never touched and a rerun
    of the same plan finds nothing to write. Folders go by tile and month of
    landing, and each task writes neighbouring scenes, so the number of files
    grows with the data and not with scenes times tasks.
    Returns the plan rows it landed.
    """
    todo = plan.where(F.col("action") == "write").select("scene_id", "band")
    blocks = source_blocks.join(todo, ["scene_id", "band"], "left_semi")
    if ten_metre_bands:
        fine = blocks.where(F.col("band").isin(*ten_metre_bands))
        blocks = halve_blocks(fine).unionByName(blocks.where(~F.col("band").isin(*ten_metre_bands)))
    blocks = blocks.withColumn("landed_month", F.date_format("landed_at", "yyyy-MM"))
    blocks.repartitionByRange("tile", "landed_month", "scene_id", "band").write.mode("append").partitionBy(
        "tile", "landed_month").parquet(bronze_root)
    return todo


def landed_blocks(bronze_root: str, like: DataFrame) -> DataFrame:
    """All blocks of a bronze store, with the columns of ``like``; none if nothing was landed yet."""
    spark = like.sparkSession
    if not storage.list_children(spark, bronze_root):
        return like.limit(0)
    return spark.read.schema(like.schema).parquet(bronze_root).select(*like.columns)
