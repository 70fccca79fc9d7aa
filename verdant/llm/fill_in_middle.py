"""Fill-in-the-middle training texts: a text is cut in three and its middle moved to the end.

A model trained on such texts learns to write what belongs between a prefix and a suffix. Cuts fall between
characters (code points), but texts are stored as UTF-8, where a character takes one to four bytes. A learned
index turns a cut's rank among the character boundaries into its byte offset: straight segments predict the
offset of every boundary within a fixed error, and a stored residual of one byte corrects the prediction exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from verdant.llm.texts import full_text, read_documents

#: Largest distance of a segment from the offsets it covers; with rounding, residuals still fit one byte.
MAX_ERROR = 126

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"


class RankIndex:
    """Byte offsets by rank: line segments with a bounded error, and one small residual per offset."""

    def __init__(self, offsets: np.ndarray):
        starts, slopes, first = [], [], 0
        while first < len(offsets):
            length, slope = _longest_segment(offsets, first)
            starts.append(first)
            slopes.append(slope)
            first += length
        self.starts, self.slopes, self.bases = np.array(starts), np.array(slopes), offsets[starts]
        self.residuals = (offsets - self.predict(np.arange(len(offsets)))).astype(np.int8)

    def predict(self, ranks: np.ndarray) -> np.ndarray:
        segment = np.searchsorted(self.starts, ranks, side="right") - 1
        return self.bases[segment] + np.floor(self.slopes[segment] * (ranks - self.starts[segment])).astype(np.int64)

    def offsets(self, ranks: np.ndarray) -> np.ndarray:
        return self.predict(ranks) + self.residuals[ranks]


def _longest_segment(offsets: np.ndarray, first: int) -> tuple[int, float]:
    """Length and slope of the longest line from offset ``first`` that stays within the error.

    Every further offset narrows the range of slopes that still pass it; the segment ends where none is left.
    """
    size = 4096
    while True:
        steps = np.arange(1, min(size, len(offsets) - first))
        rises = offsets[first + 1:first + size] - offsets[first]
        lowest = np.maximum.accumulate((rises - MAX_ERROR) / steps)
        highest = np.minimum.accumulate((rises + MAX_ERROR) / steps)
        covered = int(np.searchsorted(lowest > highest, True))  # false up to the end of the segment, then true
        if covered == len(steps) and first + size < len(offsets):
            size *= 2
            continue
        return covered + 1, float(lowest[covered - 1] + highest[covered - 1]) / 2 if covered else 0.0


def character_offsets(text: bytes) -> np.ndarray:
    """Byte offset of every character boundary of a UTF-8 text, its end included."""
    leading = np.frombuffer(text, np.uint8) & 0xC0 != 0x80
    return np.append(np.flatnonzero(leading), len(text))


@F.pandas_udf(T.StructType([T.StructField(part, T.StringType()) for part in ("prefix", "middle", "suffix")]))
def _cut(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
    """Texts in three parts, ended by the given numbers of characters; null texts give nulls."""
    for texts, firsts, seconds in batches:
        parts = []
        for text, first, second in zip(texts, firsts, seconds):
            if text is None:
                parts.append((None, None, None))
                continue
            stored = text.encode()
            a, b = RankIndex(character_offsets(stored)).offsets(np.array([first, second], np.int64))
            parts.append((stored[:a].decode(), stored[a:b].decode(), stored[b:].decode()))
        yield pd.DataFrame(parts, columns=["prefix", "middle", "suffix"])


def _draw(seed: int, k: int) -> Column:
    """The ``k``-th 32-bit number drawn for a document: part of the SHA-256 of the seed and its id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("null"))), 256)
    return F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long")


def fill_in_middle(docs: DataFrame, seed: int = 1, plain_percent: int = 10, suffix_first_percent: int = 20) -> DataFrame:
    """Rearrange every whole text of ``docs`` for fill-in-the-middle training.

    Returns per row doc_id, n (characters), form, prefix_chars, middle_chars and output. Both cuts are drawn evenly
    from all character boundaries by the document's id, so a rerun gives the same. ``form`` is

    * ``psm``: prefix marker, prefix, suffix marker, suffix, middle marker, middle;
    * ``spm``: the suffix with its marker comes first, in ``suffix_first_percent`` of the rearranged texts;
    * ``plain``: the text as it was, in ``plain_percent`` of the texts, and wherever a text is null, empty or holds
      a marker itself. Both counts are null then.

    Repeated rows are repeated, a null id draws like any other, and an empty table gives an empty result.
    """
    text = F.col("text")
    known = docs.select("doc_id", full_text().alias("text")).withColumn("n", F.char_length("text").cast("long"))
    cuts = [_draw(seed, k) % (F.col("n") + 1) for k in (0, 1)]
    marked = F.contains(text, F.lit(PREFIX)) | F.contains(text, F.lit(SUFFIX)) | F.contains(text, F.lit(MIDDLE))
    plain = (F.col("n") == 0) | marked | (_draw(seed, 2) % 100 >= 100 - plain_percent)
    form = F.when(plain, "plain").when(_draw(seed, 3) % 100 < suffix_first_percent, "spm").otherwise("psm")
    known = known.withColumns({"first": F.least(*cuts), "second": F.greatest(*cuts), "form": form})
    moved = F.col("form") != "plain"
    parts = known.withColumn("part", _cut(F.when(moved, text), F.col("first"), F.col("second")))
    prefix, suffix = (F.concat(F.lit(marker), part) for marker, part in ((PREFIX, F.col("part.prefix")), (SUFFIX, F.col("part.suffix"))))
    middle = F.concat(F.lit(MIDDLE), F.col("part.middle"))
    output = F.when(~moved, text).when(F.col("form") == "spm", F.concat(suffix, prefix, middle)).otherwise(F.concat(prefix, suffix, middle))
    return parts.select("doc_id", "n", "form", F.when(moved, F.col("first")).alias("prefix_chars"),
                        F.when(moved, F.col("second") - F.col("first")).alias("middle_chars"), output.alias("output"))


def restored_text(output: Column, form: Column) -> Column:
    """The original text of a rearranged one."""
    parts = F.split(output, "|".join([PREFIX, SUFFIX, MIDDLE]))  # nothing stands before the first marker
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output))


def rearranged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's form and cuts, with digests of the rearranged text and of the one restored from it."""
    out = fill_in_middle(read_documents(spark, folder))
    return out.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                      F.sha2(restored_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
