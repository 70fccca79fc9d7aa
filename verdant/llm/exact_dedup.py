"""Exact deduplication: a tree merge of sorted digest runs.

Every partition of the input yields a run: one record per distinct text it holds, with the best identifier seen and the
number of rows. The runs then exchange records in rounds, as in a binomial tree: with run numbers written to the base
``FAN_IN``, round k clears the k-th digit, so up to ``FAN_IN`` runs meet in the one whose digit is zero. They are sorted by digest and merged
in one pass, which keeps the best identifier of each text. The number of rounds follows the number of partitions.

A record only ever stands for rows that were already merged, so a text copied into a third of all rows
reaches any task as at most ``FAN_IN`` records a round. Each round spreads a run over tasks by digest, so no run has to fit into one.

The way back uses the same runs: the final record of a text is handed to its
run records, and these to the rows of that run, so no task receives a whole
group of copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.llm.texts import full_text, read_documents, select_rows, stored, text_key

#: Runs merged together in a round.
FAN_IN = 32

#: Rows are equal when all of these are: a 256-bit digest, checked by length and a second, unrelated hash.
IDENTITY = ["digest", "n_bytes", "check"]


def _digests(docs: DataFrame) -> DataFrame:
    """One narrow record per row, staged so that row numbers stay fixed if tasks are repeated."""
    text = full_text()
    return stored(docs.select(
        "doc_id", F.unhex(F.sha2(text, 256)).alias("digest"), F.octet_length(text).alias("n_bytes"),
        F.xxhash64(text).alias("check"), text_key(text).alias("text_key"),
        F.monotonically_increasing_id().alias("row"), F.spark_partition_id().alias("run")), "digests")


def _best(record: Column, largest: bool) -> Column:
    return F.max(record) if largest else F.min(record)


def _merge(records: DataFrame, largest: bool) -> DataFrame:
    """Runs sorted by digest and merged: one record for each text of a run."""
    key = ["run", *IDENTITY]
    return records.repartition(*key).sortWithinPartitions(*key).groupBy(*key).agg(_best(F.col("best"), largest).alias("best"), F.sum("n").alias("n"))


def merge_runs(runs: DataFrame, n_runs: int, largest: bool = False) -> DataFrame:
    """All of the ``n_runs`` runs merged into run 0, in as many rounds as their numbers have digits."""
    step = 1
    while step < n_runs:
        step *= FAN_IN
        runs = _merge(runs.withColumn("run", F.col("run") - F.col("run") % step), largest)
    return runs


def group_copies(docs: DataFrame, largest: bool = False) -> DataFrame:
    """Find the groups of equal texts and the row of each that stays.

    Returns one row per input row: doc_id, keep_id (the smallest id of the group, or the largest),
    group_size, kept, digest and text_key.

    Null texts count as empty. A null doc_id stays only if its group has no other id. If rows repeat
    one doc_id and text, exactly one of them is kept. An empty table gives an empty result; other
    columns are ignored.
    """
    rows = _digests(docs)
    has_id = F.col("doc_id").isNotNull() if largest else F.col("doc_id").isNull()
    runs = rows.groupBy(*IDENTITY, "run").agg(
        _best(F.struct(has_id.alias("flag"), "doc_id", "row"), largest).alias("best"), F.count("*").alias("n"))
    runs = stored(runs, "runs")
    n_runs = (runs.agg(F.max("run")).first()[0] or 0) + 1
    merged = merge_runs(runs, n_runs, largest)
    final = runs.select(*IDENTITY, "run").join(merged.drop("run"), IDENTITY)
    return rows.join(final, [*IDENTITY, "run"]).select(
        "doc_id", F.col("best.doc_id").alias("keep_id"), F.col("n").alias("group_size"),
        (F.col("row") == F.col("best.row")).alias("kept"), "digest", "text_key")


def drop_copies(docs: DataFrame, largest: bool = False) -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns unchanged."""
    return select_rows(docs, group_copies(docs, largest).where("kept"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the id that stays for its text (the largest), its group's size and its text's SHA-256."""
    return group_copies(read_documents(spark, folder), largest=True).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
