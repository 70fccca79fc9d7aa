"""Mixing sources to target weights by Poisson replication.

Each source gets a mean repetition rate: the tokens (here characters) it should
contribute divided by those it has. A document is repeated as often as a Poisson variable
with that mean says, where the variable is the inverse distribution at a number hashed from the
seed and the document. Nothing is drawn at run time, so a repeated task or run gives the same mix.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.llm.texts import full_text, read_documents, stored, unused_name

#: Without given weights, a source's share follows its size to this power, which lifts small sources.
SMOOTHING = 0.7


def poisson_distribution(rate: float) -> list[float]:
    """P(count <= k) for k = 0, 1, ... until it can't be told from 1 with 53 bits."""
    if not rate > 0:
        return [1.0]
    k = np.arange(int(rate + 12 * np.sqrt(rate) + 40))
    log_factorial = np.concatenate([[0.0], np.cumsum(np.log(k[1:]))])
    return np.cumsum(np.exp(k * np.log(rate) - rate - log_factorial)).clip(max=1.0).tolist()


def _uniform(seed: int, *columns: Column) -> Column:
    """A number in [0, 1) with 53 bits, fixed by the seed and the columns."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / F.lit(float(2 ** 53))


def repetition_rates(docs: DataFrame, weights: DataFrame | None = None, epochs: float = 1.0) -> DataFrame:
    """source, rate: how often a document of each source is repeated on average.

    ``weights`` (source, weight) gives target shares of the mixed text, in any unit; a source without a
    weight is left out (rate 0). ``epochs`` is the size of the mix over that of the input. Null is a source of its own.
    """
    sizes = docs.groupBy("source").agg(F.sum(F.char_length(full_text())).cast("double").alias("size"))
    if weights is None:
        sizes = sizes.withColumn("weight", F.pow("size", F.lit(SMOOTHING)))
    else:
        given = weights.select(F.col("source").alias("of"), F.col("weight").cast("double").alias("weight"))
        sizes = sizes.join(given, F.col("source").eqNullSafe(F.col("of")), "left").drop("of")
    sizes = stored(sizes, "source-sizes")
    total = sizes.agg(F.sum("size").alias("all_size"), F.sum(F.when(F.col("size") > 0, F.col("weight"))).alias("all_weight"))
    rate = F.lit(float(epochs)) * F.col("all_size") * F.col("weight") / F.col("all_weight") / F.col("size")
    return sizes.join(F.broadcast(total)).select("source", F.when(F.col("size") > 0, F.coalesce(rate, F.lit(0.0))).otherwise(0.0).alias("rate"))


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, epochs: float = 1.0, seed: int = 17) -> DataFrame:
    """The mixed corpus: every document as often as drawn for it, in a globally shuffled order.

    Returns the columns of ``docs`` and repetition_rate, n_copies and copy (from 1; a clashing name gets
    an underscore). Documents drawn zero times are absent; this is how a source is thinned out. Sources without any text have rate 0.
    Repeated rows draw the same count. An empty table gives an empty result.

    The rates are staged, so their size is known: they are broadcast below Spark's threshold and joined
    by a splittable shuffle above it. Rows then move once, to hashed places.
    """
    distribution = F.pandas_udf(lambda rates: pd.Series([poisson_distribution(r) for r in rates]), "array<double>")
    rates = stored(repetition_rates(docs, weights, epochs).withColumn("distribution", distribution("rate")), "rates")
    of, rate, steps, n, copy, place = (unused_name(docs, c) for c in ("_of", "repetition_rate", "_steps", "n_copies", "copy", "_place"))
    rates = rates.select(F.col("source").alias(of), F.col("rate").alias(rate), F.col("distribution").alias(steps))
    drawn = F.size(F.filter(F.col(steps), lambda p: p <= _uniform(seed, F.col("doc_id"), F.col("text"))))
    mixed = docs.join(rates, docs["source"].eqNullSafe(F.col(of))).withColumn(n, drawn).where(F.col(n) > 0)
    mixed = mixed.withColumn(copy, F.explode(F.sequence(F.lit(1), F.col(n)))).drop(of, steps)
    mixed = mixed.withColumn(place, F.xxhash64(F.lit(seed + 1), "doc_id", "text", copy))
    return mixed.repartition(place).sortWithinPartitions(place).drop(place)


def mixed_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """All documents mixed so that small sources weigh more than their size, in shuffled order."""
    return mix_sources(read_documents(spark, folder)).select("doc_id", "source", "repetition_rate", "n_copies", "copy", "text")
