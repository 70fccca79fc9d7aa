"""Token totals for every context limit from one exact length histogram.

Documents are encoded once and only their lengths are kept, counted per length.
Sums over all lengths from a given one upwards then answer, for every context limit,
how many documents exceed it, how many tokens fit and how many are cut off.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from verdant.llm.bpe import encode, load_bpe
from verdant.llm.texts import full_text, read_documents, stored

#: Lengths per block of the two-level sums.
BLOCK = 4096


def token_lengths(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """doc_id and n_tokens of every whole text (null and empty texts: 0)."""

    @F.pandas_udf("long")
    def count_tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        bpe = load_bpe(vocabulary)
        for texts in batches:
            yield pd.Series([len(encode(bpe, t)) for t in texts], dtype="int64")

    return docs.select("doc_id", count_tokens(full_text()).alias("n_tokens"))


def length_profile(lengths: DataFrame) -> DataFrame:
    """Answers for every context limit at which they change.

    Returns one row per distinct length: context_limit, n_docs (of exactly that length), docs_over
    (longer), share_within (documents that fit whole), truncated_tokens (sum of min(length, limit)),
    lost_tokens and total_tokens. Between two limits the token sums are linear, so the rows answer every limit;
    the quantile q is the first limit whose share_within is at least q.

    An empty table gives an empty result. Sums run inside blocks of lengths and over block totals, so
    no task sorts all lengths.
    """
    # staged, since both levels of sums read it and texts are to be encoded once
    histogram = stored(lengths.groupBy(F.col("n_tokens").alias("context_limit")).agg(F.count("*").alias("n_docs")), "length-histogram")
    histogram = histogram.withColumns({"block": F.floor(F.col("context_limit") / BLOCK), "tokens": F.col("context_limit") * F.col("n_docs")})
    longer = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    blocks = histogram.groupBy("block").agg(F.sum("n_docs").alias("d"), F.sum("tokens").alias("t")).select(
        "block", F.coalesce(F.sum("d").over(longer), F.lit(0)).alias("docs_above"), F.coalesce(F.sum("t").over(longer), F.lit(0)).alias("tokens_above"),
        F.sum("d").over(everything).alias("all_docs"), F.sum("t").over(everything).alias("total_tokens"))
    within = Window.partitionBy("block").orderBy(F.desc("context_limit")).rowsBetween(Window.unboundedPreceding, -1)
    over = histogram.join(blocks, "block").withColumns({
        "docs_over": F.col("docs_above") + F.coalesce(F.sum("n_docs").over(within), F.lit(0)),
        "tokens_over": F.col("tokens_above") + F.coalesce(F.sum("tokens").over(within), F.lit(0))})
    lost = F.col("tokens_over") - F.col("docs_over") * F.col("context_limit")
    return over.select("context_limit", "n_docs", "docs_over", (1 - F.col("docs_over") / F.col("all_docs")).alias("share_within"),
                       (F.col("total_tokens") - lost).alias("truncated_tokens"), lost.alias("lost_tokens"), "total_tokens")


def context_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Documents and tokens that fit each context limit, over the whole corpus."""
    return length_profile(token_lengths(read_documents(spark, folder)))
