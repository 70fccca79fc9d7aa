"""Per-band raster profiles and reads over landed blocks.

Each profile reduces a block's array inside the task (higher-order array
functions or an in-task explode followed by partial aggregation), so only
per-block or per-line summaries cross a shuffle, never single pixels.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdant.functions import indices
from verdant.sources.bronze import aligned_blocks, explode_pixels, latest_blocks, latest_summaries, on_shared_lines

REFLECTANCE_BANDS = ["B03", "B04", "B08"]
#: Lines whose marks share one bigint; its sign bit stays free.
LINES_PER_NUMBER = 63


def raster_metadata(headers: DataFrame) -> DataFrame:
    """Per landed band file: reference system, shape, type, nodata, pixel size and map footprint."""
    t = F.col("transform")
    xs = [t["a"] * c + t["b"] * r + t["c"] for c in (F.lit(0), F.col("width")) for r in (F.lit(0), F.col("height"))]
    ys = [t["d"] * c + t["e"] * r + t["f"] for c in (F.lit(0), F.col("width")) for r in (F.lit(0), F.col("height"))]
    return headers.select(
        "scene_id", "band", "crs", "height", "width", "dtype", "nodata", t["a"].alias("pixel_size"),
        F.least(*xs).alias("min_x"), F.least(*ys).alias("min_y"), F.greatest(*xs).alias("max_x"),
        F.greatest(*ys).alias("max_y"), F.size("overviews").alias("n_overviews"))


def raster_window(chunks: DataFrame, scene_id: str, band: str, col_off: int, row_off: int,
                  width: int, height: int) -> DataFrame:
    """Stored pixels of one band of one scene inside a pixel rectangle.

    The scene, band and block-bounds predicates reach the Parquet scan, so only
    blocks that overlap the window are read.
    """
    near = chunks.where(
        (F.col("scene_id") == scene_id) & (F.col("band") == band)
        & (F.col("row0") < row_off + height) & (F.col("col0") < col_off + width)
        & (F.col("row0") + F.col("height") > row_off) & (F.col("col0") + F.col("width") > col_off))
    px = explode_pixels(latest_blocks(on_shared_lines(near)), ["pixel_values"], [])
    inside = (F.col("px_row").between(row_off, row_off + height - 1)
              & F.col("px_col").between(col_off, col_off + width - 1))
    return px.where(inside).select("px_row", "px_col", F.col("pixel_values").alias("value"))


def downsample_nodata(chunks: DataFrame, bands: list[str] | None = None) -> DataFrame:
    """Halve resolution by 2x2 means of the non-zero pixels, rounded half to even; all-zero stays 0.

    Blocks with even origin and size contain whole 2x2 cells: they are halved
    inside their array where they are read, so only quarter-size arrays are
    shuffled to pick each block's latest landing. Pixels of other blocks are
    grouped by 2x2 cell, and a cell is kept only when all four positions are
    stored.
    """
    from verdant.sources.bronze import halve_blocks

    bands = bands or REFLECTANCE_BANDS
    chunks = on_shared_lines(chunks.where(F.col("band").isin(*bands)))
    even = reduce(lambda a, b: a & b, [F.pmod(F.col(c), 2) == 0 for c in ("row0", "col0", "height", "width")])
    halved = latest_summaries(halve_blocks(chunks.where(even)), F.col("pixel_values"))
    halved = halved.withColumnRenamed("summary", "pixel_values")
    inside = explode_pixels(halved, ["pixel_values"], ["scene_id", "band"]).select(
        "scene_id", "band", F.col("px_row").alias("block_row"), F.col("px_col").alias("block_col"),
        F.col("pixel_values").alias("value"))
    px = explode_pixels(latest_blocks(chunks.where(~even)), ["pixel_values"], ["scene_id", "band"])
    grouped = px.groupBy("scene_id", "band", F.floor(F.col("px_row") / 2).cast("int").alias("block_row"),
                         F.floor(F.col("px_col") / 2).cast("int").alias("block_col")).agg(
        F.count(F.lit(1)).alias("_n"), F.sum(F.when(F.col("pixel_values") != 0, F.col("pixel_values"))).alias("_s"),
        F.count_if(F.col("pixel_values") != 0).alias("_nz"))
    edge = grouped.where(F.col("_n") == 4).select(
        "scene_id", "band", "block_row", "block_col",
        F.when(F.col("_nz") == 0, F.lit(0)).otherwise(F.rint(F.col("_s") / F.col("_nz")).cast("int")).alias("value"))
    return inside.unionByName(edge)


def raster_overview(chunks: DataFrame, step: int = 10) -> DataFrame:
    """Zero share of each scene band from a one-in-``step`` thinned read of rows and columns."""
    w = F.col("width")

    def kept(v, i):
        return (F.pmod(F.col("row0") + F.floor(i / w), step) == 0) & (F.pmod(F.col("col0") + F.pmod(i, w), step) == 0)

    thinned = F.filter("pixel_values", kept)
    summary = F.struct(F.size(thinned).alias("n"), F.size(F.filter(thinned, lambda v: v == 0)).alias("z"))
    blocks = latest_summaries(on_shared_lines(chunks), summary).where(F.col("summary.n") > 0)
    return blocks.groupBy("scene_id", "band").agg(
        F.sum("summary.n").alias("n"), (F.lit(100.0) * F.sum("summary.z") / F.sum("summary.n")).alias("zero_pct"))


def nodata_profile(chunks: DataFrame) -> DataFrame:
    """Percentage of zero pixels per scene and band, counted inside each block's array."""
    summary = F.struct(F.size("pixel_values").alias("n"),
                       F.size(F.filter("pixel_values", lambda v: v == 0)).alias("z"))
    blocks = latest_summaries(on_shared_lines(chunks), summary)
    return blocks.groupBy("scene_id", "band").agg(
        F.sum("summary.n").alias("pixels"), (F.lit(100.0) * F.sum("summary.z") / F.sum("summary.n")).alias("zero_pct"))


def class_histogram(chunks: DataFrame) -> DataFrame:
    """Share of each scene's class pixels per code, the twelve named classes always present.

    Each block reports its counts of codes 0..11 and its rare other codes;
    only those summaries are shuffled.
    """
    n_named = len(indices.SCL_NAMES)
    vals = F.col("pixel_values")
    summary = F.struct(
        F.transform(F.sequence(F.lit(0), F.lit(n_named - 1)),
                    lambda c: F.size(F.filter(vals, lambda v: v == c))).alias("named"),
        F.filter(vals, lambda v: (v < 0) | (v >= n_named)).alias("other"))
    blocks = latest_summaries(on_shared_lines(chunks), summary, ["SCL"])
    named = blocks.select("scene_id", F.posexplode("summary.named").alias("code", "pixels"))
    other = blocks.select("scene_id", F.explode("summary.other").alias("code")).withColumn("pixels", F.lit(1))
    counts = named.unionByName(other).groupBy("scene_id", "code").agg(F.sum("pixels").cast("bigint").alias("pixels"))
    totals = counts.groupBy("scene_id").agg(F.sum("pixels").alias("_total"))
    return counts.join(totals, "scene_id").select(
        "scene_id", "code", indices.class_name(F.col("code")).alias("name"), "pixels",
        (F.col("pixels") / F.col("_total")).alias("share"))


def index_profile(chunks: DataFrame) -> DataFrame:
    """Per scene: positions with red and near infrared, share with a defined NDVI, its mean, min and max."""
    blocks = aligned_blocks(on_shared_lines(chunks), ["B04", "B08"])
    px = explode_pixels(blocks, ["red", "nir"], ["scene_id"])
    v = indices.ndvi(F.col("red"), F.col("nir"))
    return px.groupBy("scene_id").agg(
        F.count(F.lit(1)).alias("n"), (F.count(v) / F.count(F.lit(1))).alias("finite_share"),
        F.avg(v).alias("ndvi_mean"), F.min(v).alias("ndvi_min"), F.max(v).alias("ndvi_max"))


def empty_lines(chunks: DataFrame) -> DataFrame:
    """Rows and columns whose stored pixels are all zero, per scene band: count, first and last.

    Each block reports one bit per line, set if the line's pixels are all zero. Blocks beside each other are combined
    bit by bit, so single lines only appear once per strip of blocks.
    """
    w, h = F.col("width"), F.col("height")
    vals = F.col("pixel_values")

    def marks(size, is_zero):
        """Bits of the lines that are all zero, ``LINES_PER_NUMBER`` to a number."""
        def number(first):
            return F.aggregate(F.sequence(first, F.least(first + LINES_PER_NUMBER, size) - 1), F.lit(0).cast("bigint"), lambda bits, line: bits + F.when(
                is_zero(line), F.call_function("shiftleft", F.lit(1).cast("bigint"), line - first)).otherwise(0))
        return F.transform(F.sequence(F.lit(0), size - 1, F.lit(LINES_PER_NUMBER)), number)

    rows = marks(h, lambda r: F.forall(F.slice(vals, r * w + 1, w), lambda v: v == 0))
    cols = marks(w, lambda c: F.forall(F.sequence(F.lit(0), h - 1), lambda r: F.element_at(vals, r * w + c + 1) == 0))
    blocks = latest_summaries(on_shared_lines(chunks), F.struct(rows.alias("rows"), cols.alias("cols")))

    def lines(field, start, size, kind):
        strip = ["scene_id", "band", "tile", start, size, "part"]
        strips = blocks.select(*strip[:-1], F.posexplode(f"summary.{field}").alias("part", "bits")).groupBy(*strip).agg(F.bit_and("bits").alias("bits"))
        first = F.col("part") * LINES_PER_NUMBER
        single = strips.select("*", F.explode(F.sequence(first, F.least(first + LINES_PER_NUMBER, F.col(size)) - 1)).alias("at"))
        per = single.groupBy("scene_id", "band", (F.col(start) + F.col("at")).alias("line")).agg(
            F.bool_and(F.getbit("bits", F.col("at") - first) == 1).alias("zero"))
        z = F.when(F.col("zero"), F.col("line"))
        return per.groupBy("scene_id", "band").agg(
            F.count_if("zero").alias(f"zero_{kind}s"), F.min(z).alias(f"first_zero_{kind}"),
            F.max(z).alias(f"last_zero_{kind}"))

    out = lines("rows", "row0", "height", "row").join(lines("cols", "col0", "width", "col"), ["scene_id", "band"])
    return out.select("scene_id", "band", "zero_rows", "first_zero_row", "last_zero_row",
                      "zero_cols", "first_zero_col", "last_zero_col")


def approx_table_counts(chunks: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per tile: exact block rows, sketched distinct scenes and distinct pixel positions.

    Positions come from block origins and sizes alone, so the pixel arrays are
    never read; HyperLogLog sketches merge without a shuffle of keys.
    """
    pos = F.transform(F.sequence(F.lit(0), F.col("height") * F.col("width") - 1),
                      lambda i: (F.col("row0") + F.floor(i / F.col("width"))).cast("long") * F.lit(1 << 32)
                      + (F.col("col0") + F.pmod(i, F.col("width"))).cast("long"))
    rows = chunks.groupBy("tile").agg(F.count(F.lit(1)).alias("n_rows"),
                                      F.approx_count_distinct("scene_id", rsd).alias("scenes_approx"))
    origins = chunks.select("tile", "row0", "col0", "height", "width").dropDuplicates()
    positions = origins.select("tile", F.explode(pos).alias("p")).groupBy("tile").agg(
        F.approx_count_distinct("p", rsd).alias("positions_approx"))
    return rows.join(positions, "tile").select("tile", "n_rows", "scenes_approx", "positions_approx")
