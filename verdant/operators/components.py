"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdant.session import fresh_folder


def _to_smallest(edges: DataFrame) -> DataFrame:
    """Edges (a, b): each b larger than a, and each a itself, is linked to the smallest node next to a."""
    smallest = edges.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
    return edges.join(smallest, "a").select("a", "b", "low")


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of every node that has an edge to another one.

    ``edges`` has two columns of one orderable type; direction, repeats, loops and nulls do not matter.
    Returns node and component, the smallest node of its component.

    Every step replaces the edges by others that join the same nodes but point to smaller ones: first each node
    hands its larger neighbours to its smallest one, then its smaller ones. Long chains halve, so the number
    of steps grows with the logarithm of their length. It ends when every node has one edge, to a node that has none itself. Each step's
    edges are written to the shared work folder, which keeps plans short and size estimates real.
    """
    spark = edges.sparkSession
    first, second = edges.columns
    pairs = edges.select(F.greatest(first, second).alias("a"), F.least(first, second).alias("b")).where(
        F.col(first).isNotNull() & F.col(second).isNotNull() & (F.col("a") != F.col("b"))).distinct()
    folder, step = fresh_folder(spark, "components"), 0
    while True:
        path = f"{folder}/step-{step:04d}"
        pairs.write.parquet(path)
        pairs = spark.read.schema(pairs.schema).parquet(path)
        ends = pairs.select(F.col("a").alias("node"), F.lit(1).alias("links"), F.lit(0).alias("linked")).union(pairs.select("b", F.lit(0), F.lit(1)))
        if ends.groupBy("node").agg(F.sum("links").alias("links"), F.max("linked").alias("linked")).where("links + linked > 1 and links > 0").isEmpty():
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).union(pairs.select("b", "b")).distinct()
        both = pairs.union(pairs.select("b", "a"))
        larger = _to_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        smaller = _to_smallest(larger)
        pairs = smaller.select("a", F.col("low").alias("b")).union(smaller.select("b", "low").where("b != low")).distinct()
        step += 1
