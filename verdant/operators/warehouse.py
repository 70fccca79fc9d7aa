"""The star schema: date, region and scene dimensions, the measurement fact and composites.

Dimensions are small per cell or per scene; the fact is silver rows with at
least one clear pixel. The fact can be rebuilt in full or refreshed
incrementally with a lookback window, like a daily warehouse load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from verdant.operators.manifest import day_spine

FACT_COLUMNS = ["scene_id", "observed_on", "cell_idx", "ndvi_mean", "ndvi_std", "ndwi_mean", "pixel_count",
                "observed_count", "valid_count", "coverage_pct", "clear_pct"]

# Warehouse calendar bounds, the summer window (inclusive) and the growing-season months.
SPINE_FIRST, SPINE_LAST = "2025-01-01", "2026-12-31"
SUMMER_FROM, SUMMER_TO = (6, 15), (8, 31)
GROWING_MONTHS = (5, 9)


def dim_date(spark: SparkSession, first: str = SPINE_FIRST, last: str = SPINE_LAST) -> DataFrame:
    """Daily calendar: date parts, meteorological season and the summer window flag."""
    d = F.col("date_day")
    md = F.month(d) * 100 + F.dayofmonth(d)
    season = (F.when(F.month(d).isin(12, 1, 2), "winter").when(F.month(d).isin(3, 4, 5), "spring")
              .when(F.month(d).isin(6, 7, 8), "summer").otherwise("autumn"))
    lo = SUMMER_FROM[0] * 100 + SUMMER_FROM[1]
    hi = SUMMER_TO[0] * 100 + SUMMER_TO[1]
    return day_spine(spark, first, last, "date_day").select(
        "date_day", F.year(d).alias("year"), F.month(d).alias("month"), F.dayofmonth(d).alias("day"),
        F.dayofyear(d).alias("day_of_year"), F.date_format(d, "yyyy-MM").alias("year_month"),
        season.alias("season"), md.between(lo, hi).alias("in_summer_window"))


def dim_region(cells_table: DataFrame) -> DataFrame:
    """Cell dimension: the cells table with in-tile and land flags (exactly 90 % water is not land)."""
    water = F.when(~F.isnan("water_pct"), F.col("water_pct"))
    in_tile = F.col("pixels_in_tile") > 0
    return cells_table.select(
        "cell_idx", "cell_id", "lat", "lon", "area_km2", "pixels_in_tile", water.alias("water_pct"),
        in_tile.alias("in_tile"), (in_tile & (F.coalesce(water, F.lit(100.0)) < 90)).alias("is_land"))


def stg_scenes(manifest: DataFrame) -> DataFrame:
    """Staged scenes: the manifest with capture date and satellite, also of scenes never landed."""
    return manifest.select("scene_id", F.col("datetime").alias("captured_at"), F.to_date("datetime").alias("observed_on"),
                           "tile", "cloud_cover", "nodata_pct", F.substring("scene_id", 1, 3).alias("satellite"))


def scene_coverage(silver: DataFrame) -> DataFrame:
    """Measured coverage and clear shares of each scene over all its silver rows (unrounded)."""
    return silver.groupBy("scene_id").agg(
        (F.lit(100.0) * F.sum("observed_count") / F.sum("pixel_count")).alias("measured_coverage_pct"),
        (F.lit(100.0) * F.sum("valid_count") / F.nullif(F.sum("observed_count"), F.lit(0))).alias(
            "measured_clear_pct"))


def dim_scene(manifest: DataFrame, silver: DataFrame) -> DataFrame:
    """Scene dimension: capture, tile, satellite, declared and measured shares, full-tile flag."""
    measured = scene_coverage(silver)
    out = manifest.join(measured, "scene_id", "left")
    return out.select(
        "scene_id", F.col("datetime").alias("captured_at"), F.to_date("datetime").alias("observed_on"), "tile",
        F.substring("scene_id", 1, 3).alias("satellite"), F.col("cloud_cover").alias("declared_cloud_pct"),
        F.col("nodata_pct").alias("declared_nodata_pct"), "measured_coverage_pct", "measured_clear_pct",
        (F.col("measured_coverage_pct") >= 95).alias("is_full_tile"))


def fact_measurement(silver: DataFrame) -> DataFrame:
    """Silver rows with at least one clear pixel; the date becomes ``observed_on``."""
    return silver.where(F.col("valid_count") > 0).withColumnRenamed("date", "observed_on").select(*FACT_COLUMNS)


def fact_incremental(target: DataFrame | None, silver: DataFrame, lookback_days: int = 30,
                     full_refresh: bool = False, merged: DataFrame | None = None) -> DataFrame:
    """Incremental fact load: reload the lookback window before the newest stored date, and the ``merged`` scenes.

    cutoff = max(target.observed_on) - ``lookback_days``. Target rows whose key
    appears among source rows dated on or after the cutoff, or of a scene in ``merged`` (scene_id), are replaced by
    those source rows that have a clear pixel (a row reprocessed to no clear
    pixel therefore leaves the fact). New source columns are added, null in
    old rows. An empty or missing target, or ``full_refresh``, loads in full.
    """
    source = silver.withColumnRenamed("date", "observed_on").drop("year_month")
    if target is None or full_refresh:
        loaded = source.where(F.col("valid_count") > 0)
        return loaded.select(*FACT_COLUMNS, *[c for c in loaded.columns if c not in FACT_COLUMNS])
    cutoff = target.agg(F.date_sub(F.max("observed_on"), lookback_days)).first()[0]
    recent = source if cutoff is None else source.where(F.col("observed_on") >= F.lit(cutoff))
    if merged is not None and cutoff is not None:  # a late run's scenes may be older than the window
        older = source.where(F.col("observed_on") < F.lit(cutoff)).join(merged.select("scene_id").distinct(), "scene_id", "left_semi")
        recent = recent.unionByName(older)
    keys = recent.select("scene_id", "cell_idx")
    kept = target.join(keys, ["scene_id", "cell_idx"], "left_anti")
    merged = kept.unionByName(recent.where(F.col("valid_count") > 0), allowMissingColumns=True)
    extra = [c for c in merged.columns if c not in FACT_COLUMNS]
    return merged.select(*FACT_COLUMNS, *extra)


def usable_observations(fact: DataFrame, dates: DataFrame, region: DataFrame,
                        min_coverage: float = 70.0, min_clear: float = 70.0) -> DataFrame:
    """Clear, well-covered land observations tagged with year, summer window and growing season.

    The calendar is a fixed two-year spine, so it is broadcast.
    """
    d = dates.select(F.col("date_day").alias("observed_on"), "year", "month", "in_summer_window")
    land = region.where(F.col("is_land")).select("cell_idx")
    obs = (fact.where((F.col("coverage_pct") >= min_coverage) & (F.col("clear_pct") >= min_clear))
           .join(F.broadcast(d), "observed_on").join(land, "cell_idx"))
    return obs.select("cell_idx", "scene_id", "observed_on", "year", "ndvi_mean", "in_summer_window",
                      F.col("month").between(*GROWING_MONTHS).alias("growing_season"))


def _composite_columns() -> dict[str, Column]:
    """The exact summer median and growing-season 90th percentile of a cell-year's observations, with counts."""
    summer = F.when(F.col("in_summer_window"), F.col("ndvi_mean"))
    season = F.when(F.col("growing_season"), F.col("ndvi_mean"))
    return {"ndvi_summer_median": F.percentile(summer, 0.5), "n_summer_obs": F.count_if(F.col("in_summer_window")),
            "ndvi_season_p90": F.percentile(season, 0.9), "n_season_obs": F.count_if(F.col("growing_season"))}


def cell_year_composite(obs: DataFrame) -> DataFrame:
    """Per (cell, year): exact summer median and growing-season 90th percentile with counts.

    A cell-year holds at most a few hundred observations, so exact
    per-group quantiles are cheap.
    """
    return obs.groupBy("cell_idx", "year").agg(*[c.alias(name) for name, c in _composite_columns().items()])


def composites_after(obs: DataFrame, steps: DataFrame) -> DataFrame:
    """The yearly composite as it stood after each of several steps, in one pass over the observations.

    ``obs`` has usable observations with their tile and the ``step`` that added them. ``steps`` lists the steps to report
    per tile (tile, step, and any columns to keep). A cell-year has no row for steps before its first observation.
    """
    years = obs.groupBy("tile", "cell_idx", "year").agg(F.min("step").alias("_first"))
    asked = years.join(F.broadcast(steps), "tile").where(F.col("step") >= F.col("_first")).drop("_first").withColumn("_asked", F.lit(True))
    so_far = Window.partitionBy("cell_idx", "year").orderBy("step").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    rows = obs.select("cell_idx", "year", "step", "ndvi_mean", "in_summer_window", "growing_season").unionByName(asked, allowMissingColumns=True)
    return rows.withColumns({name: c.over(so_far) for name, c in _composite_columns().items()}).where("_asked").select(
        "cell_idx", "year", *[c for c in steps.columns], *_composite_columns())


def approx_cell_year_composite(obs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Composite with sketch quantiles (rank error about n/accuracy) for very large cell-years.

    Each result is one of the group's values; counts stay exact.
    """
    summer = F.when(F.col("in_summer_window"), F.col("ndvi_mean"))
    season = F.when(F.col("growing_season"), F.col("ndvi_mean"))
    return obs.groupBy("cell_idx", "year").agg(
        F.percentile_approx(summer, 0.5, accuracy).alias("ndvi_summer_median_approx"),
        F.count_if(F.col("in_summer_window")).alias("n_summer_obs"),
        F.percentile_approx(season, 0.9, accuracy).alias("ndvi_season_p90_approx"),
        F.count_if(F.col("growing_season")).alias("n_season_obs"))


def table_counts(silver: DataFrame, fact: DataFrame) -> DataFrame:
    """Rows and distinct scenes of the silver and fact tables."""
    def count(df, name):
        return df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("n_rows"),
                      F.count_distinct("scene_id").alias("n_scenes"))
    return count(silver, "silver").unionByName(count(fact, "fact"))


def greenest_cell(fact: DataFrame, region: DataFrame, month: str = "2025-07") -> DataFrame:
    """The land cell with the highest mean NDVI in ``month`` (ties: smaller cell id); no coverage filter."""
    land = region.where(F.col("is_land")).select("cell_idx")
    rows = fact.where(F.date_format("observed_on", "yyyy-MM") == month).join(land, "cell_idx")
    per_cell = rows.groupBy("cell_idx").agg(F.avg("ndvi_mean").alias("mean_ndvi"),
                                            F.count(F.lit(1)).alias("n_obs"))
    return per_cell.orderBy(F.desc("mean_ndvi"), "cell_idx").limit(1)


def cell_series(fact: DataFrame, cell: DataFrame, year: int = 2025) -> DataFrame:
    """Dated NDVI series of the cells in ``cell`` (a one-row frame with cell_idx) for one year."""
    rows = fact.where(F.year("observed_on") == year).join(F.broadcast(cell.select("cell_idx")), "cell_idx")
    return rows.select("observed_on", "scene_id", "ndvi_mean", "clear_pct").orderBy("observed_on", "scene_id")


def mask_comparison(before: DataFrame, after: DataFrame, year: int = 2025) -> DataFrame:
    """Per cell: dates the class mask removes and how the kept dates shift.

    ``before`` and ``after`` are fact tables without and with the class mask.
    """
    b = before.where(F.year("observed_on") == year).select("cell_idx", "scene_id", F.col("ndvi_mean").alias("b"))
    a = after.where(F.year("observed_on") == year).select("cell_idx", "scene_id", F.col("ndvi_mean").alias("a"))
    a = a.withColumn("_after", F.lit(True))
    j = b.join(a, ["cell_idx", "scene_id"], "left").withColumn("_a_missing", F.col("_after").isNull())
    return j.groupBy("cell_idx").agg(
        F.count_if(F.col("_a_missing")).alias("n_removed"),
        F.median(F.when(F.col("_a_missing"), F.col("b"))).alias("removed_median_ndvi"),
        F.count_if(~F.col("_a_missing")).alias("n_kept"),
        F.median(F.when(~F.col("_a_missing"), F.col("a") - F.col("b"))).alias("kept_median_shift"))


def low_readings(before: DataFrame, after: DataFrame, first: str = "2025-06-01", last: str = "2025-08-31",
                 low: float = 0.3) -> DataFrame:
    """Observations and readings below ``low`` in a window, with and without the class mask."""
    def count(df, name):
        rows = df.where(F.col("observed_on").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
        return rows.groupBy("cell_idx").agg(F.count(F.lit(1)).alias("n_obs"),
                                            F.count_if(F.col("ndvi_mean") < low).alias("n_low")).select(
            F.lit(name).alias("version"), "cell_idx", "n_obs", "n_low")
    return count(before, "before").unionByName(count(after, "after"))
