"""Year-over-year vegetation change per cell, its neighbourhood context, labels and ranks.

The change table answers: which cells lost vegetation between the summers of
two years, by how much compared with their ring-one neighbours, and of which
kind. The loss rank is a global rank computed without a one-partition
window (see ``ranking``).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from verdant.operators import ranking
from verdant.operators.components import connected_components

LABELS = ["conversion", "regional", "rotation_or_stress", "local_unclassified", "stable"]


@dataclass(frozen=True)
class ChangeRules:
    """Thresholds of the change classifier; the first matching rule names the change."""

    conversion_peak_drop: float = -0.2
    conversion_late_peak: float = 0.35
    conversion_local_excess: float = -0.1
    loss: float = -0.1
    regional_neighbour: float = -0.05
    rotation_late_peak: float = 0.5


def year_over_year(composite: DataFrame, earlier: int = 2025, later: int = 2026, min_obs: int = 4, by: tuple[str, ...] = ()) -> DataFrame:
    """Cells with at least ``min_obs`` summer observations in both years, with the deltas.

    ``by`` names columns that tell apart several composites in one table, here and in the functions below.
    """
    def year(y, tag):
        return composite.where((F.col("year") == y) & (F.col("n_summer_obs") >= min_obs)).select(
            "cell_idx", *by, F.col("ndvi_summer_median").alias(f"summer_{tag}"),
            F.col("ndvi_season_p90").alias(f"peak_{tag}"), F.col("n_summer_obs").alias(f"n_obs_{tag}"))
    e, l = str(earlier), str(later)
    j = year(earlier, e).join(year(later, l), ["cell_idx", *by])
    return j.select(
        "cell_idx", *by, f"summer_{e}", f"summer_{l}", (F.col(f"summer_{l}") - F.col(f"summer_{e}")).alias("delta_summer"),
        f"peak_{e}", f"peak_{l}", (F.col(f"peak_{l}") - F.col(f"peak_{e}")).alias("delta_peak"),
        f"n_obs_{e}", f"n_obs_{l}")


def neighbour_context(yoy: DataFrame, edges: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Median summer change and count of each changed cell's neighbours that are themselves changed."""
    deltas = yoy.select(F.col("cell_idx").alias("neighbour_idx"), *by, F.col("delta_summer").alias("_nd"))
    linked = edges.join(deltas, "neighbour_idx").join(yoy.select("cell_idx", *by), ["cell_idx", *by], "left_semi")
    return linked.groupBy("cell_idx", *by).agg(F.median("_nd").alias("neighbour_delta_summer"),
                                          F.count(F.lit(1)).alias("n_neighbours"))


def change_label(rules: ChangeRules = ChangeRules(), later: int = 2026):
    peak_l = F.col(f"peak_{later}")
    d, dp, nd, le = F.col("delta_summer"), F.col("delta_peak"), F.col("neighbour_delta_summer"), F.col("local_excess")
    return (F.when((dp <= rules.conversion_peak_drop) & (peak_l < rules.conversion_late_peak)
                   & (le <= rules.conversion_local_excess), "conversion")
            .when((d <= rules.loss) & (nd <= rules.regional_neighbour), "regional")
            .when((d <= rules.loss) & (peak_l >= rules.rotation_late_peak), "rotation_or_stress")
            .when(d <= rules.loss, "local_unclassified")
            .otherwise("stable"))


def labelled_change(yoy: DataFrame, region: DataFrame, context: DataFrame,
                    rules: ChangeRules = ChangeRules(), later: int = 2026, by: tuple[str, ...] = ()) -> DataFrame:
    """Deltas, location, neighbour context and label of each cell, which depend on its surroundings only."""
    located = yoy.join(region.select("cell_idx", "cell_id", "lat", "lon"), "cell_idx")
    j = located.join(context, ["cell_idx", *by], "left")
    j = j.withColumn("local_excess", F.col("delta_summer") - F.col("neighbour_delta_summer"))
    return j.withColumn("label", change_label(rules, later))


def vegetation_change(yoy: DataFrame, region: DataFrame, context: DataFrame,
                      rules: ChangeRules = ChangeRules(), later: int = 2026) -> DataFrame:
    """The change table: deltas, location, neighbour context, label and global loss rank."""
    return ranking.rank_by(labelled_change(yoy, region, context, rules, later), "delta_summer", "loss_rank")


def top_losses(change: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` largest losses (smallest summer delta, ties to the smaller cell id)."""
    top = change.orderBy("delta_summer", "cell_idx").limit(n)
    pos = F.row_number().over(Window.orderBy("delta_summer", "cell_idx")).cast("int")
    return top.select("cell_idx", "delta_summer", "label", "loss_rank", pos.alias("position"))


def change_summary(change: DataFrame) -> DataFrame:
    """Cells, exact median and 10th percentile of the summer change, per label and overall."""
    spark = change.sparkSession
    values = change.select("label", "delta_summer").unionByName(
        change.select(F.lit("all").alias("label"), "delta_summer"))
    counts = values.groupBy("label").agg(F.count(F.lit(1)).alias("n_cells"))
    quant = ranking.exact_quantiles(values, "delta_summer", {"median_delta": 0.5, "p10_delta": 0.1}, ["label"])
    labels = spark.createDataFrame([(x,) for x in LABELS + ["all"]], "label string")
    out = F.broadcast(labels).join(counts, "label", "left").join(quant, "label", "left")
    return out.select("label", F.coalesce("n_cells", F.lit(0)).cast("bigint").alias("n_cells"),
                      F.col("median_delta").cast("double"), F.col("p10_delta").cast("double"))


def connected_patches(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Connected sets of cells: (cell_idx, patch_id = smallest cell_idx of the patch).

    Only edges between two cells of ``nodes`` count; a cell without any is a patch of its own.
    """
    ids = nodes.select("cell_idx").distinct()
    links = (edges.select("cell_idx", "neighbour_idx").join(ids, "cell_idx", "left_semi")
             .join(ids.withColumnRenamed("cell_idx", "neighbour_idx"), "neighbour_idx", "left_semi"))
    patches = connected_components(links.select("cell_idx", "neighbour_idx")).select(
        F.col("node").alias("cell_idx"), F.col("component").alias("patch_id"))
    return ids.join(patches, "cell_idx", "left").select("cell_idx", F.coalesce("patch_id", "cell_idx").alias("patch_id"))


def loss_patches(change: DataFrame, edges: DataFrame) -> DataFrame:
    """Adjacent non-stable cells grouped into connected patches over the neighbour graph."""
    loss = change.where(F.col("label") != "stable").select("cell_idx", "label")
    patches = connected_patches(loss, edges)
    sizes = patches.groupBy("patch_id").agg(F.count(F.lit(1)).alias("patch_cells"))
    return loss.join(patches, "cell_idx").join(sizes, "patch_id").select(
        "cell_idx", "patch_id", "patch_cells", "label")
