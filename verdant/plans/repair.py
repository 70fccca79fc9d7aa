"""Repair of silver after daily runs.

A daily run measures what the catalog lists when it starts. Scenes published later are missing from silver, and
scenes that a later version withdraws (too cloudy, or without a band) are still in it. A repair compares silver with
the scenes that are ready now, measures what is missing and deletes what no longer belongs, in one new version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdant.operators.zonal import measure_on_raster
from verdant.plans.silver_table import SilverTable
from verdant.session import fresh_folder
from verdant.sources.catalog import capture_days
from verdant.sources.run_log import RunLog

REPAIR_DDL = "scene_id string, captured_on date, action string, n_rows bigint"


def repair_silver(table: SilverTable, ready: DataFrame, chunks: DataFrame, spans: DataFrame, items: DataFrame, log: RunLog) -> DataFrame:
    """Bring silver to the state of a full rebuild over the ``ready`` scenes; all other scenes' rows stay untouched.

    Returns one row per scene with rows inserted or deleted: scene_id, captured_on, action ('insert' or 'delete') and
    n_rows. A scene whose capture day was corrected is both deleted and inserted. If silver is right already, nothing
    is written and the result is empty.
    """
    spark = table.spark
    wanted = ready.select("scene_id", "datetime", F.to_date("datetime").alias("date"))
    held = table.read().groupBy("scene_id", "date", "year_month").agg(F.count(F.lit(1)).alias("n_rows"))
    gone = held.join(wanted, ["scene_id", "date"], "left_anti").persist()
    missing = wanted.join(held, ["scene_id", "date"], "left_anti")
    staging = fresh_folder(spark, "silver-staging")
    with log.timed("silver_repair") as counters:
        measure_on_raster(chunks, spans, missing).write.parquet(staging)
        rows = spark.read.parquet(staging)
        added = rows.groupBy("scene_id").agg(F.count(F.lit(1)).alias("n_rows"))
        changes = added.withColumn("action", F.lit("insert")).unionByName(gone.select("scene_id", "n_rows", F.lit("delete").alias("action")))
        days = capture_days(items).withColumnRenamed("id", "scene_id")
        report = changes.join(days, "scene_id", "left").select("scene_id", "captured_on", "action", "n_rows")
        path = fresh_folder(spark, "silver-repair")
        report.write.parquet(path)  # before the merge, which changes what it is compared with
        report = spark.read.schema(REPAIR_DDL).parquet(path)
        if report.limit(1).count():
            counters.update({k: v for k, v in table.merge(rows, gone).items() if k != "version"})
    gone.unpersist()
    return report
