"""State of a stream: the newest row of every key, in hash buckets.

A micro-batch reads and rewrites only the buckets that its keys fall into, so a small batch costs little however large
the state is. Folding a batch twice gives the same state, so a batch that is repeated after a stop does no harm.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.plans.silver_table import SilverTable


class KeyedState:
    def __init__(self, spark: SparkSession, root: str, schema: str, key: list[str], newest: Callable[[DataFrame], DataFrame], buckets: int = 64):
        """``newest`` reduces rows to the one that counts of each ``key``. The number of ``buckets`` must not change later."""
        self.table = SilverTable(spark, root, key=key, partition="bucket")
        self.key, self.newest, self.buckets = key, newest, buckets
        if self.table.latest_version() is None:
            self.table.replace(spark.createDataFrame([], f"{schema}, bucket string"))

    def fold(self, batch: DataFrame) -> None:
        """Take in the rows of one batch."""
        batch = batch.withColumn("bucket", F.pmod(F.xxhash64(*self.key), F.lit(self.buckets)).cast("string")).persist()
        touched = [r[0] for r in batch.select("bucket").distinct().collect()]  # at most the number of buckets
        if touched:
            merged = self.newest(self.table.read(months=touched).unionByName(batch))
            self.table.replace_parts(merged.select(*self.table.schema().names).repartition("bucket"), touched)
        batch.unpersist()

    def read(self) -> DataFrame:
        return self.table.read().drop("bucket")
