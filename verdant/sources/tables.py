"""Input tables of the warehouse, read as Parquet with declared schemas.

Each table is one Parquet dataset ``<folder>/<name>.parquet``. Declaring the
schema keeps every job independent of inference and lets Spark prune columns
and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TRANSFORM = T.StructType([T.StructField(n, T.DoubleType()) for n in "abcdef"])

SCHEMAS: dict[str, str] = {
    "scene_items": (
        "id string, collection string, bbox array<double>, "
        "properties struct<datetime: string, `grid:code`: string, `eo:cloud_cover`: double, "
        "nodata_pixel_percentage: double, platform: string, updated: string>, "
        "assets array<struct<key: string, href: string, media_type: string>>, published_at timestamp"
    ),
    "band_chunks": (
        "scene_id string, tile string, band string, row0 int, col0 int, height int, width int, "
        "pixel_values array<int>, landed_at timestamp"
    ),
    "raster_headers": (
        "scene_id string, band string, href string, crs string, height int, width int, dtype string, "
        "nodata double, transform struct<a: double, b: double, c: double, d: double, e: double, f: double>, "
        "overviews array<int>, read_at timestamp"
    ),
    "hex_cells": (
        "cell_idx bigint, cell_id string, tile string, q int, r int, center_x double, center_y double, "
        "side_m double, boundary array<struct<x: double, y: double>>"
    ),
    "stage_runs": (
        "ts timestamp, run_id string, deployment string, stage string, seconds double, status string, "
        "interval_start string, interval_end string, scenes bigint, bands_written bigint, "
        "bands_skipped bigint, rows_out bigint, rows_updated bigint, rows_inserted bigint"
    ),
    "table_commits": (
        "table_path string, version bigint, line_no int, "
        "commit_info struct<timestamp: bigint, operation: string, operation_parameters: string, "
        "read_version: bigint, is_blind_append: boolean>, "
        "add struct<path: string, partition_values: struct<year_month: string>, size: bigint, "
        "modification_time: bigint, data_change: boolean, stats: string>, "
        "remove struct<path: string, deletion_timestamp: bigint, data_change: boolean, size: bigint>, "
        "protocol struct<min_reader_version: int, min_writer_version: int>, "
        "meta_data struct<id: string, schema_string: string, partition_columns: array<string>>"
    ),
    "file_listing": "table_path string, path string, size_bytes bigint, modified_at timestamp",
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table from ``folder`` with its declared schema.

    The run log is read with whatever columns its files have, since any stage may add a counter.
    """
    reader = spark.read
    if name == "stage_runs":
        runs = reader.option("mergeSchema", "true").parquet(table_path(folder, name))
        return runs.withColumn("ts", F.col("ts").cast("timestamp"))
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(folder, name))


class Tables:
    """Lazy access to the input tables of one data folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)


def stream_source(folder: str, name: str) -> str:
    """A glob naming a table's Parquet data for a file stream.

    A glob works whether the table is one Parquet file or a folder of part
    files; a file stream cannot take a single file path directly.
    """
    return f"{folder.rstrip('/')}/{name}.parque[t]"
