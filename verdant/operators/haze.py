"""Haze that the cloud mask missed: scenes whose readings dip below those of the dates around them.

Vegetation changes slowly, so a reading should lie near the line between the same cell's previous and next
readings. One cell may leave that line for many reasons; a whole scene below it was taken through haze.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def reading_residuals(obs: DataFrame) -> DataFrame:
    """Each observation between two others of its cell, with ``residual``: its NDVI less the value expected on its date.

    Expected is the value of the straight line in time between the neighbours, or their mean if they share one date.
    The first and last observation of a cell have no residual.
    """
    cell = Window.partitionBy("cell_idx").orderBy("observed_on", "scene_id")
    reading = F.struct("observed_on", "ndvi_mean")
    before, after = F.lag(reading).over(cell).alias("before"), F.lead(reading).over(cell).alias("after")
    placed = obs.select("cell_idx", "scene_id", "observed_on", "ndvi_mean", before, after).where("before is not null and after is not null")
    days = F.date_diff("after.observed_on", "before.observed_on")
    share = F.when(days == 0, 0.5).otherwise(F.date_diff("observed_on", "before.observed_on") / F.nullif(days, F.lit(0)))
    expected = F.col("before.ndvi_mean") + share * (F.col("after.ndvi_mean") - F.col("before.ndvi_mean"))
    return placed.select("cell_idx", "scene_id", "observed_on", (F.col("ndvi_mean") - expected).alias("residual"))


def haze_scenes(obs: DataFrame) -> DataFrame:
    """Scenes with the number and median of their readings' residuals; clearly negative medians point to haze.

    A scene has at most one residual for each cell of its tile, so its exact median fits into one task.
    """
    residuals = reading_residuals(obs).where(F.col("residual").isNotNull())
    return residuals.groupBy("scene_id", "observed_on").agg(
        F.count(F.lit(1)).alias("compared_cells"), F.median("residual").alias("median_residual"))
