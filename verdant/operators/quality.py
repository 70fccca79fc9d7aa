"""Data tests of the warehouse and alerts on the run log.

Every check returns its offending rows or failure counts; no rows or zero
failures means a pass. ``quality_report`` runs them all and gives each use a
status: pass, warn or error. Row checks over one table become a single
aggregate, and the report unions the results so one job computes them.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdant.operators.change import LABELS

USE_DDL = "table_name string, column_name string, failures bigint"


def _use(df: DataFrame, table: str, column: str, failures: Column) -> DataFrame:
    return df.agg(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                  failures.cast("bigint").alias("failures"))


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _per_table(uses, count) -> DataFrame:
    """One aggregate per table over all its uses, then one row per use.

    ``uses`` are (table name, frame, column, *args); ``count`` maps a use to
    its failure-count column. Each table is read once however many of its
    columns are checked.
    """
    tables: dict[str, tuple[DataFrame, list]] = {}
    for use in uses:
        tables.setdefault(use[0], (use[1], []))[1].append(use)
    out = []
    for name, (df, items) in tables.items():
        agg = df.agg(*[count(u).cast("bigint").alias(f"_f{i}") for i, u in enumerate(items)])
        rows = F.array(*[F.struct(F.lit(name).alias("table_name"), F.lit(u[2]).alias("column_name"),
                                  F.col(f"_f{i}").alias("failures")) for i, u in enumerate(items)])
        out.append(agg.select(F.explode(rows).alias("u")).select("u.*"))
    return _union(out)


def check_not_null(uses: list[tuple[str, DataFrame, str]]) -> DataFrame:
    """Per (table, column): rows where the column is null."""
    return _per_table(uses, lambda u: F.count_if(F.col(u[2]).isNull()))


def check_unique(uses: list[tuple[str, DataFrame, str]]) -> DataFrame:
    """Per (table, column): distinct non-null values that occur more than once."""
    out = []
    for t, df, c in uses:
        dup = df.where(F.col(c).isNotNull()).groupBy(c).count().where(F.col("count") > 1)
        out.append(_use(dup, t, c, F.count(F.lit(1))))
    return _union(out)


def check_unique_combination(uses: list[tuple[str, DataFrame, list[str]]]) -> DataFrame:
    """Per (table, columns): combinations (nulls included) that occur more than once."""
    out = []
    for t, df, cols in uses:
        dup = df.groupBy(*cols).count().where(F.col("count") > 1)
        out.append(_use(dup, t, ",".join(cols), F.count(F.lit(1))))
    return _union(out)


def check_range(uses: list[tuple[str, DataFrame, str, float, float]]) -> DataFrame:
    """Per (table, column): values outside the inclusive range; null passes, NaN fails."""
    def failures(u):
        v = F.col(u[2])
        return F.count_if(F.coalesce(F.isnan(v) | (v < u[3]) | (v > u[4]), F.lit(False)))
    return _per_table(uses, failures)


def check_accepted_values(df: DataFrame, column: str = "label", accepted=tuple(LABELS)) -> DataFrame:
    """Distinct values outside the accepted set with their row counts; nulls pass."""
    bad = df.where(F.col(column).isNotNull() & ~F.col(column).isin(*accepted))
    return bad.groupBy(F.col(column).alias("label")).agg(F.count(F.lit(1)).alias("n_rows"))


def check_relationships(uses: list[tuple[str, DataFrame, str, DataFrame, str]]) -> DataFrame:
    """Per (child table, column): non-null keys absent from the parent column."""
    out = []
    for t, child, c, parent, pc in uses:
        keys = parent.select(F.col(pc).alias(c)).where(F.col(c).isNotNull())
        orphans = child.where(F.col(c).isNotNull()).join(keys, c, "left_anti")
        out.append(_use(orphans, t, c, F.count(F.lit(1))))
    return _union(out)


def check_declared_nodata(dim_scene: DataFrame, tolerance: float = 5.0) -> DataFrame:
    """Scenes whose declared nodata share differs from the measured one by more than ``tolerance`` points."""
    measured = F.lit(100.0) - F.col("measured_coverage_pct")
    bad = F.abs(measured - F.col("declared_nodata_pct")) > tolerance
    return dim_scene.where(bad).select("scene_id", "declared_nodata_pct",
                                       F.round(measured, 2).alias("measured_nodata_pct"))


def check_freshness(fact: DataFrame, as_of: str = "2027-01-10", max_age_days: int = 14) -> DataFrame:
    """One row with the newest fact date when it is older than ``max_age_days`` before ``as_of``."""
    latest = fact.agg(F.max("observed_on").alias("latest"))
    return latest.where(F.col("latest") < F.date_sub(F.lit(as_of).cast("date"), max_age_days))


def check_full_scene_cells(dim_scene: DataFrame, silver: DataFrame, region: DataFrame, cells: DataFrame,
                           scene_tiles: DataFrame, share: float = 0.9) -> DataFrame:
    """Full-tile scenes observing fewer than ``share`` of their tile's in-tile cells."""
    full = dim_scene.where(F.col("is_full_tile")).select("scene_id", "measured_coverage_pct")
    observed = silver.where(F.col("observed_count") > 0).groupBy("scene_id").agg(
        F.count(F.lit(1)).alias("observed_cells"))
    expected = region.where(F.col("in_tile")).join(cells.select("cell_idx", "tile"), "cell_idx").groupBy(
        "tile").agg(F.count(F.lit(1)).alias("expected_cells"))
    j = (full.join(scene_tiles, "scene_id").join(observed, "scene_id", "left").join(expected, "tile", "left")
         .select("scene_id", "measured_coverage_pct",
                 F.coalesce("observed_cells", F.lit(0)).cast("bigint").alias("observed_cells"),
                 F.coalesce("expected_cells", F.lit(0)).cast("bigint").alias("expected_cells")))
    return j.where(F.col("observed_cells") < share * F.col("expected_cells"))


def check_latest_usable(dim_scene: DataFrame, min_clear: float = 10.0) -> DataFrame:
    """Scenes of the newest capture date that are almost entirely cloudy (null share passes)."""
    newest = dim_scene.agg(F.max("observed_on").alias("observed_on"))
    j = dim_scene.join(F.broadcast(newest), "observed_on").where(F.col("measured_clear_pct") < min_clear)
    return j.select("scene_id", "observed_on", "measured_clear_pct")


def _since(as_of: str, days: int) -> Column:
    return F.lit(as_of).cast("timestamp") - F.make_interval(days=F.lit(days))


def check_failed_stages(runs: DataFrame, as_of: str = "2027-01-01T00:00:00Z", days: int = 7) -> DataFrame:
    """Stage runs that ended in error since ``as_of`` minus ``days``."""
    return runs.where((F.col("status") == "error") & (F.col("ts") >= _since(as_of, days))).select(
        "ts", "run_id", "deployment", "stage")


def check_slow_stages(runs: DataFrame, as_of: str = "2027-01-01T00:00:00Z", days: int = 7,
                      min_seconds: float = 60.0, factor: float = 3.0) -> DataFrame:
    """Recent successful runs over ``min_seconds`` and over ``factor`` times the stage's median."""
    from verdant.operators.ranking import exact_quantiles

    ok = runs.where(F.col("status") == "ok")
    med = exact_quantiles(ok, "seconds", {"med_seconds": 0.5}, ["deployment", "stage"])
    recent = ok.where(F.col("ts") >= _since(as_of, days)).join(med, ["deployment", "stage"])
    slow = recent.where((F.col("seconds") > min_seconds) & (F.col("seconds") > factor * F.col("med_seconds")))
    return slow.select("ts", "run_id", "deployment", "stage", "seconds", "med_seconds")


@dataclass
class QualityInputs:
    """The warehouse tables the data tests read."""

    silver: DataFrame
    cells: DataFrame
    manifest: DataFrame
    dim_region: DataFrame
    dim_scene: DataFrame
    dim_date: DataFrame
    fact: DataFrame
    composite: DataFrame
    change: DataFrame
    hex_cells: DataFrame
    scene_tiles: DataFrame
    runs: DataFrame


def not_null_uses(q: QualityInputs):
    return [("silver", q.silver, "scene_id"), ("silver", q.silver, "cell_idx"), ("cells", q.cells, "cell_idx"),
            ("scenes", q.manifest, "scene_id"), ("dim_region", q.dim_region, "cell_idx"),
            ("dim_scene", q.dim_scene, "scene_id"), ("dim_date", q.dim_date, "date_day"),
            ("fact_measurement", q.fact, "cell_idx"), ("fact_measurement", q.fact, "scene_id"),
            ("fact_measurement", q.fact, "observed_on"), ("fact_measurement", q.fact, "ndvi_mean"),
            ("fact_measurement", q.fact, "observed_count"), ("vegetation_change", q.change, "cell_idx"),
            ("vegetation_change", q.change, "delta_summer")]


def unique_uses(q: QualityInputs):
    return [("cells", q.cells, "cell_idx"), ("scenes", q.manifest, "scene_id"),
            ("dim_region", q.dim_region, "cell_idx"), ("dim_scene", q.dim_scene, "scene_id"),
            ("dim_date", q.dim_date, "date_day"), ("vegetation_change", q.change, "cell_idx")]


def unique_combination_uses(q: QualityInputs):
    return [("silver", q.silver, ["scene_id", "cell_idx"]), ("fact_measurement", q.fact, ["scene_id", "cell_idx"]),
            ("cell_year_composite", q.composite, ["cell_idx", "year"])]


def range_uses(q: QualityInputs):
    return [("dim_region", q.dim_region, "water_pct", 0, 100),
            ("dim_scene", q.dim_scene, "declared_cloud_pct", 0, 100),
            ("dim_scene", q.dim_scene, "measured_coverage_pct", 0, 100),
            ("fact_measurement", q.fact, "ndvi_mean", -1, 1), ("fact_measurement", q.fact, "coverage_pct", 0, 100),
            ("fact_measurement", q.fact, "clear_pct", 0, 100), ("vegetation_change", q.change, "delta_summer", -2, 2)]


def relationship_uses(q: QualityInputs):
    return [("fact_measurement", q.fact, "cell_idx", q.dim_region, "cell_idx"),
            ("fact_measurement", q.fact, "scene_id", q.dim_scene, "scene_id"),
            ("fact_measurement", q.fact, "observed_on", q.dim_date, "date_day")]


WARN_CHECKS = {"check_declared_nodata", "check_latest_usable", "check_failed_stages", "check_slow_stages"}


def quality_report(q: QualityInputs, as_of_date: str = "2027-01-10",
                   as_of_ts: str = "2027-01-01T00:00:00Z", run_parts: bool = True) -> DataFrame:
    """All 40 data tests with failures, severity and status (pass, warn or error).

    With ``run_parts`` each check family runs as its own job and its few
    result rows are checkpointed, so the report is a union of small tables
    rather than one plan with dozens of branches to re-plan adaptively.
    """
    def multi(name, df):
        return df.select(F.concat(F.lit(name + ":"), "table_name", F.lit("."), "column_name").alias("test_name"),
                         "failures")

    def single(name, df):
        return df.agg(F.lit(name).alias("test_name"), F.count(F.lit(1)).cast("bigint").alias("failures"))

    parts = [
        multi("check_not_null", check_not_null(not_null_uses(q))),
        multi("check_unique", check_unique(unique_uses(q))),
        multi("check_unique_combination", check_unique_combination(unique_combination_uses(q))),
        multi("check_range", check_range(range_uses(q))),
        single("check_accepted_values", check_accepted_values(q.change)),
        multi("check_relationships", check_relationships(relationship_uses(q))),
        single("check_declared_nodata", check_declared_nodata(q.dim_scene)),
        single("check_freshness", check_freshness(q.fact, as_of_date)),
        single("check_full_scene_cells", check_full_scene_cells(q.dim_scene, q.silver, q.dim_region, q.hex_cells,
                                                                q.scene_tiles)),
        single("check_latest_usable", check_latest_usable(q.dim_scene)),
        single("check_failed_stages", check_failed_stages(q.runs, as_of_ts)),
        single("check_slow_stages", check_slow_stages(q.runs, as_of_ts)),
    ]
    if run_parts:
        from verdant.session import ensure_checkpoint_dir

        ensure_checkpoint_dir(q.silver.sparkSession)
        parts = [part.checkpoint(eager=True) for part in parts]
    out = _union(parts)
    check = F.split(F.col("test_name"), ":")[0]
    severity = F.when(check.isin(*WARN_CHECKS), "warn").otherwise("error")
    return out.select("test_name", severity.alias("severity"), "failures",
                      F.when(F.col("failures") == 0, "pass").otherwise(severity).alias("status"))
