"""Removal of repeated passages by fingerprints and a radix sort of fixed-length strings.

A byte goes if it lies in a string of ``LENGTH`` bytes that also starts earlier in the corpus.

1. Every such string is named by one run of ``GRAM`` bytes in it, that with the smallest hash. Equal strings have equal
   names, and neighbouring strings mostly share one, so a text gives about one name per 35 bytes.
2. Only stretches whose name occurs at two places can repeat. They are cut out and dealt into bins by name, so that all
   copies of a string meet in one bin. The stretches of a name with more than ``COMMON`` places are dealt over several bins,
   and the strings that are first in their bin are then compared between bins by a digest. So no task holds all places of a passage.
3. The strings of a bin are put in order by a stable radix sort, ``STEP`` bytes at a time from the last to the first. Equal
   strings are then neighbours, the earliest first. All but the earliest repeat.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import md5

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.llm.texts import compressed, decompress, full_text, read_documents, stored, text_key

LENGTH, GRAM, STEP = 100, 32, 2
#: Bytes of text for each bin. The stretches of a bin are fewer, and fit a processor's cache.
BIN = 500_000
#: Places of one name that a bin takes.
COMMON = 2000
#: Stretches cut out of their texts at a time.
AT_ONCE = 10_000
#: Stands for a missing id, which comes after all others.
NO_ID = 2 ** 63 - 1

_SPAN = LENGTH - GRAM + 1


def _rolling(data: np.ndarray, width: int) -> np.ndarray:
    """A hash of the ``width`` bytes from each position on."""
    doubled, factor, total, at = data.astype(np.uint64) + np.uint64(1), np.uint64(0x9E3779B97F4A7C15), None, 0
    size = 1
    while True:
        if width & size:
            part = doubled[at:]
            total = part if total is None else total[:len(part)] * factor + part
            at += size
        if 2 * size > width:
            return total[:len(data) - width + 1]
        with np.errstate(over="ignore"):
            doubled, factor = doubled[:-size] * factor + doubled[size:], factor * factor
        size *= 2


def named_stretches(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Name, first and last start of each stretch of neighbouring strings with one name."""
    if len(data) < LENGTH:
        return np.zeros(0, np.int64), np.zeros(0, np.int32), np.zeros(0, np.int32)
    grams = _rolling(data, GRAM)
    grams = (grams ^ (grams >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    # hash above, place below: the smallest is the leftmost of the smallest hashes
    low = (grams & np.uint64(0xFFFFFFFF80000000)) | np.arange(len(grams), dtype=np.uint64)
    size = 1
    while 2 * size <= _SPAN:
        low = np.minimum(low[:-size], low[size:])
        size *= 2
    low = np.minimum(low[:len(grams) - _SPAN + 1], low[_SPAN - size:])
    place = (low & np.uint64(0x7FFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.diff(place, prepend=-1))
    return grams[place[first]].view(np.int64), first.astype(np.int32), np.append(first[1:] - 1, len(place) - 1).astype(np.int32)


def merged_order(text: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """``starts`` in the order of the ``LENGTH`` bytes from each on, by radix sort. Equal strings stay in the order given."""
    gained = (text[:-1].astype(np.uint16) << 8) | text[1:]
    for ahead in range(LENGTH - STEP, -1, -STEP):
        starts = starts[np.argsort(gained[ahead:][starts], kind="stable")]
    return starts


def repeats(stretches: list[bytes]) -> list[np.ndarray]:
    """For each stretch, which of its strings occur earlier: in an earlier stretch, or further left in it."""
    text, sizes = np.frombuffer(b"".join(stretches), np.uint8), np.array(list(map(len, stretches)))
    ends = np.cumsum(sizes)
    order = merged_order(text, np.flatnonzero(np.repeat(ends, sizes) - np.arange(len(text)) >= LENGTH))
    hashes = _rolling(text, LENGTH)[order]
    repeated = np.zeros(len(text), bool)
    # equal strings are neighbours, the earliest first
    repeated[order[1:][hashes[1:] == hashes[:-1]]] = True
    return [repeated[end - size:end - LENGTH + 1] for end, size in zip(ends, sizes)]


def _ranges(marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edges = np.diff(np.concatenate([[False], marks, [False]]).astype(np.int8))
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)


def _name(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        found = [named_stretches(np.frombuffer(t.encode(errors="surrogatepass"), np.uint8)) for t in rows["text"]]
        counts = [len(names) for names, *_ in found]
        yield pd.DataFrame({"doc_id": np.repeat(rows["doc_id"].to_numpy(), counts), "tag": np.repeat(rows["tag"].to_numpy(), counts),
                            **{c: np.concatenate([f[i] for f in found]) for i, c in enumerate(("name", "first", "last"))}})


def _cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The shared stretches of each text, ``AT_ONCE`` at a time, since they overlap and take much more memory than the texts."""
    for rows in batches:
        row = np.repeat(np.arange(len(rows)), [len(f) for f in rows["first"]])
        stretches = pd.DataFrame({c: rows[c].to_numpy()[row] for c in ("doc_id", "tag")} | {c: np.concatenate(rows[c].tolist()) for c in ("name", "parts", "first", "last")})
        opened, data = -1, b""
        for at in range(0, len(row), AT_ONCE):
            part, cut = stretches[at:at + AT_ONCE], []
            for i, first, last in zip(row[at:at + AT_ONCE].tolist(), part["first"].tolist(), part["last"].tolist()):
                if i != opened:
                    opened, data = i, decompress(rows["packed"].iat[i])
                cut.append(data[first:last + LENGTH])
            yield part.drop(columns="last").assign(bytes=cut)


def _merge_bin(rows: pd.DataFrame) -> pd.DataFrame:
    """Ranges that repeat within the bin; and with a digest, each other string whose name is in several bins."""
    rows = rows.sort_values(["doc_id", "tag", "first"], kind="stable")
    seen: dict[bytes, int] = {}
    copies = np.array([seen.setdefault(b, i) != i for i, b in enumerate(rows["bytes"])])
    again = rows[copies]
    out = [pd.DataFrame({"doc_id": again["doc_id"], "tag": again["tag"], "start": again["first"], "end": again["first"] + again["bytes"].str.len(), "digest": None})]
    rest = rows[~copies]
    # a long string of one letter repeats in its own stretch, so lone stretches are merged too if they are long
    rest = rest[rest["name"].duplicated(keep=False) | (rest["bytes"].str.len() >= LENGTH + GRAM) | (rest["parts"] > 1)]
    if len(rest):
        found = []
        for d, t, f, parts, data, marks in zip(rest["doc_id"], rest["tag"], rest["first"], rest["parts"], rest["bytes"], repeats(rest["bytes"].tolist())):
            if marks.any():
                found += [(d, t, f + s, f + e - 1 + LENGTH, None) for s, e in zip(*_ranges(marks))]
            if parts > 1:
                found += [(d, t, f + s, f + s + LENGTH, md5(data[s:s + LENGTH]).digest()) for s in np.flatnonzero(~marks).tolist()]
        out.append(pd.DataFrame(found, columns=["doc_id", "tag", "start", "end", "digest"]))
    return pd.concat([o for o in out if len(o)] or out[:1]).astype(dict.fromkeys(["doc_id", "tag", "start", "end"], "int64"))


def _repeats_between_bins(strings: DataFrame) -> DataFrame:
    """Places of the strings that also start earlier in another bin."""
    place = F.struct("doc_id", "tag", "start", "end")
    # staged, so that the join can send few digests to every task, or split the places of a frequent one
    earliest = stored(strings.groupBy("digest").agg(F.min(place).alias("earliest"), F.count("*").alias("n")).where("n > 1").drop("n"), "earliest")
    return strings.join(earliest, "digest").where(place != F.col("earliest")).select("doc_id", "tag", "start", "end")


def _remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        out = []
        for doc_id, tag, packed, starts, ends in zip(rows["doc_id"], rows["tag"], rows["packed"], rows["starts"], rows["ends"]):
            data = np.frombuffer(decompress(packed), np.uint8)
            gone = np.zeros(len(data), bool)
            for start, end in zip(starts, ends):
                gone[start:end] = True
            out.append((doc_id, tag, int(gone.sum()), len(_ranges(gone)[0]), data[~gone].tobytes()))
        yield pd.DataFrame(out, columns=["doc_id", "tag", "n_removed", "n_spans", "kept"])


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Find every byte covered by a string of 100 bytes that also starts earlier.

    Earlier means in a row with a smaller doc_id, or further left in the same text. Strings are judged on the input and never cross
    rows. Returns per row doc_id, n_bytes, n_removed, n_spans (maximal removed runs), text_sha256 of the whole text and kept: what is
    left, as bytes (a removed run may begin or end inside a character), or null where nothing is removed.

    Null texts count as empty. Rows without an id come last. Rows that share an id are ordered by a hash of their text; those that share the text
    too are one document, and get the same result. A later copy of a whole text of 100 bytes or more loses all of it.

    Texts move once, compressed; after that only those with a name that others have too.
    """
    text = full_text()
    named = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), F.xxhash64(text).alias("tag"), text.alias("text"))
    keys = stored(named.select("doc_id", "tag", text_key(F.col("text")).alias("text_key"), F.octet_length("text").cast("long").alias("n_bytes"),
                               F.sha2("text", 256).alias("text_sha256")), "texts")
    owners = keys.groupBy("text_key").agg(F.min(F.struct("doc_id", "tag")).alias("owner"))

    stretches = named.mapInPandas(_name, "doc_id long, tag long, name long, first int, last int")
    frequent = stored(stretches.groupBy("name").agg(F.count("*").alias("n")).where("n > 1").select("name", F.ceil(F.col("n") / COMMON).cast("int").alias("parts")), "names")
    shared = stretches.join(frequent, "name").groupBy("doc_id", "tag").agg(F.collect_set(F.struct("name", "parts", "first", "last")).alias("shared"))
    shared = shared.join(owners.select("owner.*").distinct(), ["doc_id", "tag"], "left_semi")
    suspects = stored(named.select("doc_id", "tag", compressed("text").alias("packed")).join(shared, ["doc_id", "tag"]).dropDuplicates(["doc_id", "tag"]), "suspects")

    total = keys.agg(F.sum("n_bytes")).first()[0] or 0
    part = F.pmod(F.xxhash64("doc_id", "tag", "first"), F.col("parts"))
    bins = F.pmod(F.xxhash64("name", part), F.lit(int(total // BIN) + 1))
    # arrays of numbers reach Python as they are, while each struct would become a dict
    cut = suspects.select("doc_id", "tag", "packed", *[F.col("shared")[c].alias(c) for c in ("name", "parts", "first", "last")]).mapInPandas(_cut, "doc_id long, tag long, name long, parts int, first int, bytes binary")
    merged = stored(cut.groupBy(bins.alias("bin")).applyInPandas(_merge_bin, "doc_id long, tag long, start long, end long, digest binary"), "merged")
    ranges = merged.where("digest is null").drop("digest").union(_repeats_between_bins(merged.where("digest is not null")))
    ranges = ranges.groupBy("doc_id", "tag").agg(F.collect_list(F.struct("start", "end")).alias("ranges"))
    ranges = ranges.select("doc_id", "tag", F.col("ranges.start").alias("starts"), F.col("ranges.end").alias("ends"))
    changed = suspects.drop("shared").join(ranges, ["doc_id", "tag"]).mapInPandas(_remove, "doc_id long, tag long, n_removed long, n_spans long, kept binary")

    copied = (F.struct("doc_id", "tag") != F.col("owner")) & (F.col("n_bytes") >= LENGTH)
    found = keys.join(owners, "text_key").withColumn("copied", copied).join(changed, ["doc_id", "tag"], "left")
    return found.select(
        F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "n_bytes", F.when(F.col("copied"), F.col("n_bytes")).otherwise(F.coalesce("n_removed", F.lit(0))).alias("n_removed"),
        F.when(F.col("copied"), 1).otherwise(F.coalesce("n_spans", F.lit(0))).cast("long").alias("n_spans"), "text_sha256",
        F.when(F.col("copied"), F.lit(b"")).otherwise(F.col("kept")).alias("kept"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without its repeated passages, as counts and a digest."""
    return remove_repeated_passages(read_documents(spark, folder)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.coalesce(F.sha2("kept", 256), F.col("text_sha256")).alias("kept_sha256"))
