"""How far each catalog scene got towards the yearly composite, and what stopped it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdant.sources.catalog import NEEDED_BANDS, judged_items, slim_items


def scene_lineage(items: DataFrame, chunks: DataFrame, fact: DataFrame, usable: DataFrame,
                  collection: str = "optical-l2a", max_cloud: float = 80.0) -> DataFrame:
    """One row per scene of ``collection``: where it stopped, the bands it lacks and its rows in the later layers.

    The latest published version of an item decides. The layers are counted per scene before they are joined.
    """
    cloud = F.col("properties.`eo:cloud_cover`")
    scenes = judged_items(slim_items(items)).where(F.col("collection") == collection).select(
        F.col("id").alias("scene_id"), F.col("_bad").alias("bad"), (cloud.isNull() | (cloud >= max_cloud)).alias("cloudy"))
    landed = chunks.groupBy("scene_id").agg(F.collect_set("band").alias("landed"))
    count = lambda rows, name: rows.groupBy("scene_id").agg(F.count("*").alias(name))
    out = scenes.join(landed, "scene_id", "left").join(count(fact, "fact_cells"), "scene_id", "left").join(count(usable, "usable_cells"), "scene_id", "left")
    needed = F.array(*[F.lit(b) for b in sorted(NEEDED_BANDS)])
    out = out.fillna(0, ["fact_cells", "usable_cells"]).withColumn("missing_bands", F.array_except(needed, F.coalesce("landed", F.array().cast("array<string>"))))
    stopped = (F.when(F.col("bad"), "rejected").when(F.col("cloudy"), "cloudy").when(F.col("landed").isNull(), "not_landed")
               .when(F.size("missing_bands") > 0, "incomplete").when(F.col("fact_cells") == 0, "not_clear")
               .when(F.col("usable_cells") == 0, "unusable").otherwise("used"))
    return out.select("scene_id", stopped.alias("stopped_at"), "missing_bands", "fact_cells", "usable_cells")
