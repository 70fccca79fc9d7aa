"""The stored zone raster: built once per tile and grid, then read by every measuring run.

``<root>/spans`` holds the spans of each build and ``<root>/tiles`` lists what was built. A build is listed after its
spans are written, so one that stopped before has no effect. A tile is found again by a key of its raster's transform and
its cells; if the grid of a tile changes, only that tile is built anew, and nothing is overwritten.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.operators.zone_raster import SPAN_DDL, zone_spans
from verdant.session import checkpoint_root
from verdant.sources import storage

TILE_DDL = "tile string, grid_key bigint, build string"


class ZoneStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _stored(self) -> DataFrame:
        if not storage.exists(self.spark, f"{self.root}/tiles"):
            return self.spark.createDataFrame([], TILE_DDL)
        tiles = self.spark.read.schema(TILE_DDL).parquet(f"{self.root}/tiles")
        return tiles.groupBy("tile", "grid_key").agg(F.min("build").alias("build"))  # one of builds that ran at the same time

    @staticmethod
    def _keys(cells: DataFrame, transforms: DataFrame) -> DataFrame:
        grids = cells.groupBy("tile").agg(F.bit_xor(F.xxhash64("cell_idx", "boundary")).alias("cells"), F.count("*").alias("n"))
        key = F.xxhash64("transform", "width", "height", "cells", "n").alias("grid_key")
        return transforms.join(grids, "tile", "left").select("tile", key)

    def build_missing(self, cells: DataFrame, transforms: DataFrame) -> int:
        """Build and store the raster of every tile that has none for its grid; returns the number of tiles built."""
        missing = self._keys(cells, transforms).join(self._stored(), ["tile", "grid_key"], "left_anti").persist()
        n = missing.count()
        if n:
            build = uuid.uuid4().hex
            spans = zone_spans(cells.join(missing, "tile", "left_semi"), transforms)
            spans.withColumn("build", F.lit(build)).write.partitionBy("build", "tile").mode("append").parquet(f"{self.root}/spans")
            missing.withColumn("build", F.lit(build)).coalesce(1).write.mode("append").parquet(f"{self.root}/tiles")
        missing.unpersist()
        return n

    def read(self, cells: DataFrame, transforms: DataFrame) -> DataFrame:
        """Spans of the given tiles with the given cells (tile, px_row, first_col, last_col, cell_idx), as far as they are stored."""
        if not storage.exists(self.spark, f"{self.root}/spans"):
            return self.spark.createDataFrame([], SPAN_DDL)
        wanted = self._keys(cells, transforms).join(self._stored(), ["tile", "grid_key"]).select("tile", "build")
        spans = self.spark.read.schema(f"{SPAN_DDL}, build string").parquet(f"{self.root}/spans")
        return spans.join(wanted, ["tile", "build"], "left_semi").select("tile", "px_row", "first_col", "last_col", "cell_idx")


def stored_spans(cells: DataFrame, transforms: DataFrame) -> DataFrame:
    """The zone raster of the given tiles from the store that all runs of one work folder share.

    Tiles that have none for their grid are built first.
    """
    spark = cells.sparkSession
    store = ZoneStore(spark, f"{checkpoint_root(spark).rstrip('/')}/zone-raster")
    store.build_missing(cells, transforms)
    return store.read(cells, transforms)
