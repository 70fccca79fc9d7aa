"""Streaming jobs over an input folder, each run until the available input is processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from verdant.session import fresh_folder
from verdant.sources.tables import stream_source
from verdant.streaming import jobs as sj


def manifest_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Keep the manifest current from the catalog item stream; return the resulting manifest."""
    work = fresh_folder(spark, "manifest-stream")
    return sj.keep_manifest_current(spark, stream_source(folder, "scene_items"), f"{work}/state",
                                    f"{work}/checkpoint")


def stage_latest_status(spark: SparkSession, folder: str) -> DataFrame:
    """Latest outcome of every stage of every run from the run-log stream."""
    work = fresh_folder(spark, "stage-status")
    return sj.latest_stage_status(spark, stream_source(folder, "stage_runs"), f"{work}/state",
                                  f"{work}/checkpoint")
