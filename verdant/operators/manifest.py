"""Reports and work lists over the scene manifest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from verdant.operators import ranking
from verdant.sources.catalog import interval

PROFILE_QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def manifest_profile(manifest: DataFrame) -> DataFrame:
    """Scenes per tile and the spread of declared cloud and nodata shares.

    One row per (tile, measure); statistics ignore nulls; quantiles are exact
    with linear interpolation and computed without gathering a tile's values
    into one task (a null tile is a group of its own).
    """
    key = ["tile", "measure"]
    long = manifest.select("tile", "cloud_cover", "nodata_pct").unpivot(
        ["tile"], ["cloud_cover", "nodata_pct"], "measure", "value")
    v = F.col("value")
    stats = long.groupBy(*key).agg(
        F.count(F.lit(1)).alias("n_scenes"), F.count(v).alias("n"),
        F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"), F.min(v).alias("min"), F.max(v).alias("max"))
    quant = ranking.exact_quantiles(long, "value", PROFILE_QUANTILES, key)
    out = stats.join(quant, [stats[k].eqNullSafe(quant[k]) for k in key], "left")
    return out.select(*[stats[k] for k in key], "n_scenes", "n", "mean", "std", "min",
                      *list(PROFILE_QUANTILES), "max")


def clearest_scene(manifest: DataFrame, max_nodata: float = 5.0) -> DataFrame:
    """Per tile and UTC month, the least cloudy scene with nodata below ``max_nodata``.

    Ties go to the earlier capture, then the smaller scene id.
    """
    eligible = manifest.where(F.col("nodata_pct") < max_nodata)
    order = F.struct("cloud_cover", "datetime", "scene_id")
    pick = F.min_by(F.struct("scene_id", "cloud_cover", "nodata_pct"), order)
    out = (eligible.groupBy("tile", F.date_format("datetime", "yyyy-MM").alias("year_month"))
           .agg(pick.alias("s")))
    return out.select("tile", "year_month", "s.scene_id", "s.cloud_cover", "s.nodata_pct")


def first_scenes(manifest: DataFrame, start="2025-06-01T00:00:00Z", end="2025-09-01T00:00:00Z",
                 limit: int = 10) -> DataFrame:
    """The earliest ``limit`` scenes of ``[start, end)`` by capture time then id; 0 means all."""
    chosen = manifest.where(interval(F.col("datetime"), start, end)).select("scene_id", "datetime")
    if limit and limit > 0:
        top = chosen.orderBy("datetime", "scene_id").limit(limit)
        w = F.row_number().over(Window.orderBy("datetime", "scene_id"))
        return top.select("scene_id", "datetime", w.cast("int").alias("position"))
    keyed = chosen.select("scene_id", "datetime", F.struct("datetime", "scene_id").alias("_k"))
    pos = ranking.sorted_positions(keyed.select("_k"), ["_k"])
    return (keyed.join(pos, "_k").select("scene_id", "datetime", (F.col("_start") + 1).cast("int").alias("position")))


def day_spine(spark: SparkSession, first: str, last: str, name: str = "day") -> DataFrame:
    """One row per calendar day from ``first`` to ``last`` inclusive."""
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"))).alias(name))


def interval_gate(manifest: DataFrame, first_day: str = "2025-01-01", last_day: str = "2026-12-31",
                  boundary_hour: int = 0) -> DataFrame:
    """Scene counts of the daily run intervals and whether each run proceeds.

    Interval d begins on day d at ``boundary_hour`` UTC and lasts 24 hours; by default it is the calendar day.
    Each scene falls into exactly
    one interval, so one aggregate over the manifest plus a left join from the
    day spine (two years, a fixed size) gives every interval, empty ones
    included.
    """
    spark = manifest.sparkSession
    shifted = F.to_date(F.col("datetime") - F.make_interval(hours=F.lit(boundary_hour)))
    counts = manifest.groupBy(shifted.alias("day")).agg(F.count(F.lit(1)).alias("scenes"))
    spine = day_spine(spark, first_day, last_day)
    start = F.to_timestamp(F.col("day")) + F.make_interval(hours=F.lit(boundary_hour))
    out = F.broadcast(spine).join(counts, "day", "left").select(
        start.alias("interval_start"), (start + F.expr("INTERVAL 1 DAY")).alias("interval_end"),
        F.coalesce(F.col("scenes"), F.lit(0)).cast("bigint").alias("scenes"))
    return out.withColumn("status", F.when(F.col("scenes") == 0, "skip").otherwise("ok"))
