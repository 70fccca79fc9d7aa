"""Near-duplicate groups by MinHash with sequential Bayesian verification.

1. Every text becomes its set of five-word shingles and a MinHash signature. Texts with equal words
   are one node from here on.
2. Signatures are cut into bands. In each bucket of equal bands the members are paired with the one that meets most nodes
   in all its buckets, not with each other, so a bucket of any size gives a linear number of pairs.
3. The signatures of a pair are compared batch by batch. After each batch the posterior of the similarity says
   whether the pair can still reach the threshold; it is dropped when the chance is below ``MISS``.
4. What is left is verified on the full sets.
5. Members of one bucket may be linked although neither is linked to its representative. Nodes of
   buckets that hold several groups are therefore joined on their rarest shingles. Two sets above the threshold always share one of
   these, at places that leave room for enough common shingles, so this step misses nothing between those nodes. Places and sizes are
   part of what is joined on: pages of one template, whose common shingles come too late for the threshold, never meet.
6. The links' connected components are the groups; links found in the last step join whole groups.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.llm.texts import full_text, read_documents, select_rows, stored, text_key
from verdant.operators.components import connected_components

#: Words in a shingle, and the least similarity (Jaccard, in percent) of a link.
WORDS, SIMILARITY = 5, 80
#: Signature layout. A pair at 80 % similarity shares no band with a chance of 7e-5, one at 85 % of 8e-7.
BANDS, ROWS = 24, 5
#: Signature values compared at a time, and the chance at which a pair is given up.
BATCH, MISS = 20, 1e-7
#: Sets meet by size class; the sizes in a class differ by less than this factor.
SIZE_STEP = 1.05

_random = np.random.default_rng(20)
_MULTIPLIERS = _random.integers(0, 2 ** 63, BANDS * ROWS, dtype=np.uint64)[:, None] * np.uint64(2) + np.uint64(1)
_MASKS = _random.integers(0, 2 ** 63, BANDS * ROWS, dtype=np.uint64)[:, None]
_BLOCK = 4096


def split_words(text: str) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case."""
    return text.encode(errors="surrogatepass").lower().split()


def shingle_set(words: list[bytes]) -> np.ndarray:
    """Distinct hashes of all runs of five words; of the whole sequence if it is shorter."""
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(WORDS, len(words))
    runs = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        runs = (runs ^ hashes[i:i + len(runs)]) * np.uint64(0x9E3779B97F4A7C15)
        runs ^= runs >> np.uint64(29)
    return np.unique(runs)


def signature(shingles: np.ndarray) -> np.ndarray:
    low = np.full(BANDS * ROWS, 0xFFFFFFFF, np.uint64)
    for start in range(0, len(shingles), _BLOCK):
        low = np.minimum(low, (((shingles[start:start + _BLOCK] ^ _MASKS) * _MULTIPLIERS) >> np.uint64(32)).min(axis=1))
    return low.astype(np.uint32)


def least_matches(similarity: int = SIMILARITY, miss: float = MISS) -> list[int]:
    """For each number of compared values, the fewest matches with which a pair is kept.

    With an even prior, the chance that the similarity is at least t after m matches in n comparisons is that of at most
    m successes in n + 1 trials of chance t.
    """
    t, out = similarity / 100, []
    for n in range(BATCH, BANDS * ROWS + 1, BATCH):
        chances = np.cumsum([comb(n + 1, m) * t ** m * (1 - t) ** (n + 1 - m) for m in range(n + 1)])
        out.append(int(np.searchsorted(chances, miss)))
    return out


def _profiles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        out = []
        for text in rows["text"]:
            words = split_words(text)
            shingles = shingle_set(words)
            out.append((xxhash.xxh3_128_digest(b" ".join(words)), len(shingles), signature(shingles).tobytes() if words else None))
        yield pd.concat([rows[["doc_id", "text_key"]], pd.DataFrame(out, columns=["set_key", "n_shingles", "signature"])], axis=1).astype({"doc_id": "Int64"})


def _plausible(similarity: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    needed = least_matches(similarity)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pairs in batches:
            first, second = (np.frombuffer(b"".join(pairs[c]), np.uint32).reshape(len(pairs), -1) for c in ("signature_a", "signature_b"))
            alive, matches = np.arange(len(pairs)), np.zeros(len(pairs), int)
            for batch, least in enumerate(needed):
                part = slice(batch * BATCH, (batch + 1) * BATCH)
                matches[alive] += (first[alive, part] == second[alive, part]).sum(axis=1)
                alive = alive[matches[alive] >= least]
            yield pairs.iloc[alive][["a", "b"]]
    return run


def _linked(similarity: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pairs in batches:
            keep = []
            for first, second in zip(pairs["shingles_a"], pairs["shingles_b"]):
                x, y = np.frombuffer(first, np.uint64), np.frombuffer(second, np.uint64)
                common = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * common >= similarity * (len(x) + len(y) - common))
            yield pairs.loc[keep, ["a", "b"]]
    return run


def _with_both(pairs: DataFrame, nodes: DataFrame, column: str) -> DataFrame:
    """Pairs (a, b) with ``column`` of both nodes."""
    for end in "ab":
        pairs = pairs.join(nodes.select(F.col("node").alias(end), F.col(column).alias(f"{column}_{end}")), end)
    return pairs


def _shingles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        yield pd.DataFrame({"text_key": rows["text_key"], "shingles": [shingle_set(split_words(t)).tobytes() for t in rows["text"]]})


def _explode_shingles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        sets = [np.frombuffer(s, np.int64) for s in rows["shingles"]]
        for start in range(0, len(sets), 64):
            part = sets[start:start + 64]
            yield pd.DataFrame({"node": np.repeat(rows["node"].to_numpy()[start:start + 64], list(map(len, part))), "shingle": np.concatenate(part)})


def rare_shingles(sets: DataFrame, groups: DataFrame, similarity: int) -> DataFrame:
    """The rarest shingles of each node, of which it shares one with every similar node.

    ``groups`` (node, group) names the nodes to compare. Shingles are ordered by the number of nodes that hold them. Returns
    node, group, n (size of the set), shingle and its place in that order.
    """
    sizes = sets.join(groups, "node").select("node", "group", (F.octet_length("shingles") / 8).cast("long").alias("n"))
    shingles = sets.join(groups, "node", "left_semi").mapInPandas(_explode_shingles, "node long, shingle long")
    held = shingles.groupBy("shingle").agg(F.count("*").alias("holders")).where("holders > 1")
    # shingles of one node alone come first in its order and pair with nothing, so only their number counts
    ordered = shingles.join(held, "shingle").groupBy("node").agg(F.array_sort(F.collect_list(F.struct("holders", "shingle"))).alias("held")).join(sizes, "node")
    place = (F.col("n") - F.size("held") + F.col("i")).alias("place")
    return ordered.select("node", "group", "n", "held", F.posexplode("held").alias("i", "s")).select("node", "group", "n", F.col("s.shingle").alias("shingle"), place).where(
        100 * (F.col("n") - F.col("place")) >= similarity * F.col("n"))


def _size_class(size: Column) -> Column:
    return F.floor(F.log(size) / F.log(F.lit(SIZE_STEP))).cast("int")


def shingle_meetings(rare: DataFrame, similarity: int) -> DataFrame:
    """Rows of ``rare_shingles`` that meet: a larger set (columns ending in _a) and a smaller one (_b) of another group.

    The sets share at most what follows the common shingle in the order of either. With a partner at least as large, that must be
    2 s / (1 + s) of the smaller set for a similarity s, so few of its shingles take part. The larger set meets only the
    size classes for which it has enough left.
    """
    left = F.col("n") - F.col("place")
    mixed = rare.groupBy("shingle").agg(F.min("group").alias("lowest"), F.max("group").alias("highest")).where("lowest < highest")
    rare = rare.join(mixed.drop("highest"), "shingle").withColumn("in_lowest", F.col("group") == F.col("lowest")).drop("lowest")
    named = lambda end: [F.col(c).alias(f"{c}_{end}") for c in ("node", "group", "n", "place")]
    smaller = rare.where((100 + similarity) * left >= 2 * similarity * F.col("n")).select("shingle", "in_lowest", _size_class(F.col("n")).alias("size_class"), *named("b"))
    most = F.least(F.col("n"), ((100 + similarity) * left - similarity * F.col("n")) / similarity)
    classes = F.sequence(_size_class(similarity * F.col("n") / 100), _size_class(most))
    # of two groups one is not the lowest, so the largest group is never paired with itself
    partners = F.when(F.col("in_lowest"), F.array(F.lit(False))).otherwise(F.array(F.lit(False), F.lit(True)))
    larger = rare.withColumn("size_class", F.explode(classes)).withColumn("in_lowest", F.explode(partners)).select("shingle", "in_lowest", "size_class", *named("a"))
    return larger.join(smaller, ["shingle", "in_lowest", "size_class"])


def _rare_shingle_pairs(sets: DataFrame, groups: DataFrame, similarity: int) -> DataFrame:
    """Pairs of nodes (a, b) of different groups that can be similar, found on their rarest shingles."""
    room = F.least(F.col("n_a") - F.col("place_a"), F.col("n_b") - F.col("place_b"))
    able = (100 + similarity) * room >= similarity * (F.col("n_a") + F.col("n_b"))
    ordered = (F.col("n_a") > F.col("n_b")) | ((F.col("n_a") == F.col("n_b")) & (F.col("node_a") > F.col("node_b")))
    pairs = shingle_meetings(stored(rare_shingles(sets, groups, similarity), "rare-shingles"), similarity).where((F.col("group_a") != F.col("group_b")) & ordered & able)
    return pairs.select(F.greatest("node_a", "node_b").alias("a"), F.least("node_a", "node_b").alias("b")).distinct()


def near_duplicate_groups(docs: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """Group documents whose shingle sets are similar, directly or through others.

    Returns one row per input row: doc_id, n_shingles, component_id (the smallest id of the group) and text_key.

    Null and empty texts, and texts of white space, have no shingles and are groups of their own. A group without any id has
    a null component_id. Repeated rows are repeated; an empty table gives an empty result.
    """
    profiles = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_key(full_text()).alias("text_key"), full_text().alias("text")).mapInPandas(
        _profiles, "doc_id long, text_key binary, set_key binary, n_shingles long, signature binary"), "profiles")
    nodes = stored(profiles.where("n_shingles > 0").groupBy("set_key").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")).alias("of"), F.first("signature").alias("signature")).select(
        F.monotonically_increasing_id().alias("node"), "set_key", "of.doc_id", "of.text_key", "signature"), "nodes")

    width = 4 * ROWS
    bands = F.array(*[F.xxhash64(F.lit(band), F.substring("signature", band * width + 1, width)) for band in range(BANDS)])
    banded = nodes.select("node", F.explode(bands).alias("bucket"))
    shared = banded.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1")
    meetings = stored(banded.join(shared, "bucket"), "meetings")
    # The node that meets most others is the least altered of its near copies: what is similar to any of them is mostly similar
    # to it. The order is the same in all buckets, so near copies that share many buckets meet one representative.
    met = meetings.groupBy("node").agg(F.sum("members").alias("met"))
    chosen = F.max(F.struct("met", F.xxhash64("node").alias("draw"), "node")).alias("chosen")
    representatives = meetings.join(met, "node").groupBy("bucket").agg(chosen).select("bucket", F.col("chosen.node").alias("representative"))
    buckets = stored(meetings.drop("members").join(representatives, "bucket"), "buckets")

    candidates = buckets.where("node != representative").select(F.greatest("node", "representative").alias("a"), F.least("node", "representative").alias("b")).distinct()
    plausible = _with_both(candidates, nodes, "signature").mapInPandas(_plausible(similarity), "a long, b long")
    members = nodes.join(buckets.select("node").distinct(), "node", "left_semi").select("node", "doc_id", "text_key")
    texts = select_rows(docs.select("doc_id", "text"), members).select(text_key(full_text()).alias("text_key"), full_text().alias("text"))
    # one text stands for each node, so texts and nodes meet one to one
    sets = stored(texts.mapInPandas(_shingles, "text_key binary, shingles binary").join(members, "text_key").select("node", "shingles").dropDuplicates(["node"]), "shingle-sets")
    linked = lambda pairs: _with_both(pairs, sets, "shingles").mapInPandas(_linked(similarity), "a long, b long")
    links = stored(linked(plausible), "links")

    components = connected_components(links)
    groups = buckets.select("bucket", "node").join(components, "node", "left").withColumn("group", F.coalesce("component", "node"))
    open_buckets = groups.groupBy("bucket").agg(F.min("group").alias("lowest"), F.max("group").alias("highest")).where("lowest < highest")
    unsettled = stored(groups.join(open_buckets, "bucket", "left_semi").select("node", "group").distinct(), "unsettled")
    missed = linked(_rare_shingle_pairs(sets, unsettled, similarity))
    # what is left to join are whole groups, so only their names are linked
    joined = connected_components(_with_both(missed, unsettled, "group").select("group_a", "group_b"))
    renamed = joined.select(F.col("node").alias("component"), F.col("component").alias("whole"))

    placed = nodes.select("node", "set_key", "doc_id").join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    placed = placed.join(renamed, "component", "left").withColumn("component", F.coalesce("whole", "component"))
    named = placed.join(placed.groupBy("component").agg(F.min("doc_id").alias("component_id")), "component").select("set_key", "component_id")
    found = profiles.drop("signature").join(named, "set_key", "left")
    return found.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"), "text_key")


def drop_near_duplicates(docs: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, that with the smallest id; all columns unchanged.

    Texts without words are kept; so are documents without an id, unless their group has one with an id.
    """
    return select_rows(docs, near_duplicate_groups(docs, similarity).where(F.col("doc_id").eqNullSafe(F.col("component_id"))))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document at 85 % similarity."""
    return near_duplicate_groups(read_documents(spark, folder), similarity=85).select(
        "doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
