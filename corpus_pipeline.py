"""The corpus pipeline: from raw documents to encoded training text.

Each stage takes (spark, docs, folder) and returns a table that is written as Parquet and read again as the next
stage's ``docs``. All but the last return the columns of ``documents``:

1. documents whose text has no language are dropped; missing and wrong languages are set right;
2. of equal texts one document stays;
3. of near-duplicates one document stays;
4. the languages of each source are mixed to their target weights, in shuffled order;
5. what is left is encoded.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.llm.chunked_bpe import encode_documents
from verdant.llm.exact_dedup import drop_copies
from verdant.llm.language_id import drop_unidentified
from verdant.llm.mixing import mix_sources
from verdant.llm.near_dedup import drop_near_duplicates
from verdant.llm.texts import read_documents, stored, unused_name


def identify_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return drop_unidentified(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each language of a source counts as a source of its own, so that small languages are lifted too."""
    source = unused_name(docs, "_source")
    by_language = docs.withColumns({source: F.col("source"), "source": F.struct("source", "lang")})
    return mix_sources(by_language).withColumn("source", F.col(source)).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return encode_documents(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("identify languages", identify_languages),
    ("drop exact copies", drop_exact_copies),
    ("drop near copies", drop_near_copies),
    ("mix sources", mix),
    ("encode", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``; returns doc_id and ids of every encoded document."""
    docs = read_documents(spark, folder)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
