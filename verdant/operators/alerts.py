"""Dated vegetation loss: cells whose readings stay well below last year's level for the season.

Each clear reading of a cell is held against the median of the cell's readings around the same date one year earlier.
Three or more low readings in a row are an alert. Everything runs on one shuffle by cell; a cell has at most a few
hundred readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Days around last year's date that count, the drop that makes a reading low, and how many in a row make an alert.
WINDOW_DAYS, LOW_DROP, IN_A_ROW = 15, -0.1, 3


def seasonal_drops(obs: DataFrame) -> DataFrame:
    """Each observation with ``drop``: its NDVI less the median around the same date last year.

    Observations without any reading in last year's window are left out. 29 February is held against 28 February.
    """
    # every observation stands in its cell's timeline twice: on its own day as a reading, and one year earlier as a question
    reading = obs.select("cell_idx", "scene_id", "observed_on", "ndvi_mean", F.unix_date("observed_on").alias("day"), F.lit(False).alias("asks"))
    question = reading.withColumns({"day": F.unix_date(F.add_months("observed_on", -12)), "asks": F.lit(True)})
    around = Window.partitionBy("cell_idx").orderBy("day").rangeBetween(-WINDOW_DAYS, WINDOW_DAYS)
    expected = F.percentile(F.when(~F.col("asks"), F.col("ndvi_mean")), 0.5).over(around)
    answered = reading.unionByName(question).withColumn("expected", expected).where(F.col("asks") & F.col("expected").isNotNull())
    return answered.select("cell_idx", "scene_id", "observed_on", (F.col("ndvi_mean") - F.col("expected")).alias("drop"))


def loss_alerts(obs: DataFrame) -> DataFrame:
    """One row per unbroken run of at least three low observations of a cell, with its dates, length and mean drop.

    An alert is open while no later observation of the cell has been compared.
    """
    cell = Window.partitionBy("cell_idx")
    so_far = cell.orderBy("observed_on", "scene_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    low = F.col("drop") <= LOW_DROP
    # low observations with the same number of normal ones before them follow each other
    runs = seasonal_drops(obs).withColumn("normal_before", F.count_if(~low).over(so_far))
    runs = runs.withColumn("is_open", F.col("normal_before") == F.max("normal_before").over(cell))
    found = runs.where(low).groupBy("cell_idx", "normal_before", "is_open").agg(
        F.sort_array(F.collect_list(F.struct("observed_on", "scene_id"))).alias("seen"), F.avg("drop").alias("mean_drop"))
    seen = F.col("seen")
    return found.where(F.size(seen) >= IN_A_ROW).select(
        "cell_idx", seen[0]["scene_id"].alias("first_scene"), seen[0]["observed_on"].alias("started_on"),
        seen[IN_A_ROW - 1]["observed_on"].alias("confirmed_on"), F.element_at(seen, -1)["observed_on"].alias("last_low_on"),
        F.size(seen).cast("long").alias("n_low"), "mean_drop", "is_open")
