"""Helpers shared by the text operators: reading, staging and row selection."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from verdant.session import fresh_folder

#: Whether Spark removes the shuffle files of a query when it ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to the shared work folder and read back.

    The written files survive lost executors, end the lineage and give the
    planner real sizes. What was shuffled for them goes as soon as they are
    written, so that an operator of several steps needs the disk of one.
    """
    spark = df.sparkSession
    path = fresh_folder(spark, label)
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def full_text() -> Column:
    """The whole text, with null as the empty text."""
    return F.coalesce(F.col("text"), F.lit(""))


def text_key(text: Column) -> Column:
    """16 bytes that name a text; equal texts share them."""
    return F.unhex(F.md5(text))


def select_rows(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """Rows of ``docs`` named by ``kept`` (doc_id, text_key), each (doc_id, text) once.

    Null ids match null ids. Rows meet on id and text, so a large group of equal
    texts is spread over tasks by its ids. All columns of ``docs`` are returned.
    """
    key, row_id = unused_name(docs, "_text_key"), unused_name(docs, "_row_id")
    named = docs.withColumns({key: text_key(full_text()), row_id: F.coalesce(F.col("doc_id").cast("string"), F.lit("null"))})
    wanted = kept.select(F.coalesce(F.col("doc_id").cast("string"), F.lit("null")).alias(row_id), F.col("text_key").alias(key)).distinct()
    return named.join(wanted, [row_id, key], "left_semi").dropDuplicates([row_id, key]).select(*docs.columns)


@F.pandas_udf(T.BinaryType())
def compressed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """Texts in UTF-8, compressed for a shuffle."""
    compress = zstandard.ZstdCompressor().compress
    for texts in batches:
        yield pd.Series([compress(t.encode(errors="surrogatepass")) for t in texts], dtype=object)


def decompress(packed: bytes) -> bytes:
    return zstandard.decompress(packed)
