"""Periodic runs: stretches of a text in which the same few words repeat again and again.

Such stretches come from broken page templates, log output and generators caught in a loop. The search matches
texts against themselves. Words are cut into blocks of 8, 16, 32, ... words; a run with period q holds a block of
at most q words that occurs again q words later. A suffix array gathers the places of equal blocks, and a wavelet
tree over it answers where a block occurs next within a window. Two occurrences in one window belong to a
progression, whose ends give the period. Every candidate is then extended word by word, exactly, as far as it goes.

All texts of a batch are searched together in NumPy; blocks of different texts never match.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import compress, count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from verdant.llm.texts import full_text

#: A run has at least this many words and this many periods.
MIN_WORDS, MIN_PERIODS = 24, 3
#: Length of the smallest blocks: runs of MIN_WORDS words with shorter periods always hold a whole one and its next copy.
SMALLEST_BLOCK = 8
#: Texts are searched together until they have this many words, which bounds memory.
WORDS_AT_ONCE = 1 << 17


class SuffixRanks:
    """Suffix order of several texts, sorted by doubling, with the rank of every block of 1, 2, 4, ... words.

    Equal blocks of one text share a rank, which is the first of their slots in ``order``. ``repeated[k]`` lists
    the places whose block of 2**k words occurs more than once, with their slots.
    """

    def __init__(self, words: np.ndarray, texts: np.ndarray, ends: np.ndarray):
        n = len(words)
        key = texts * (words.max(initial=0) + 1) + words
        self.order = np.argsort(key, kind="stable")
        self.ranks: list[np.ndarray] = []
        self.repeated: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        slots, rank = np.arange(n), np.full(n + 1, -1, np.int32)
        key, block = key[self.order], 1
        while len(slots):
            first = np.append(True, key[1:] != key[:-1])
            heads = np.flatnonzero(first)
            group = np.cumsum(first) - 1
            sizes = np.diff(heads, append=len(slots))
            rank = rank.copy()
            rank[self.order[slots]] = slots[heads][group]
            shared = sizes[group] > 1
            low, slots = slots[heads][group][shared], slots[shared]
            places = self.order[slots]
            self.ranks.append(rank)
            self.repeated.append((places, low, low + sizes[group][shared]))
            following = np.where(places + block < ends[places], rank[np.minimum(places + block, n)], -1)
            key = low * (n + 1) + following + 1
            by_next = np.argsort(key, kind="stable")
            self.order[slots], key = places[by_next], key[by_next]
            block *= 2

    def forward(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words from ``a`` and ``b`` on are equal; both lie in one text."""
        start = a
        for k in reversed(range(len(self.ranks))):
            equal = self.ranks[k][a] == self.ranks[k][b]
            a, b = a + (equal << k), b + (equal << k)
        return a - start

    def backward(self, a: np.ndarray, b: np.ndarray, start: np.ndarray) -> np.ndarray:
        """How many words before ``a`` and ``b`` are equal, in a text that begins at ``start``."""
        end = a
        for k in reversed(range(len(self.ranks))):
            inside = a - (1 << k) >= start
            equal = inside & (self.ranks[k][np.where(inside, a - (1 << k), 0)] == self.ranks[k][np.where(inside, b - (1 << k), 0)])
            equal &= inside
            a, b = a - (equal << k), b - (equal << k)
        return end - a


class WaveletTree:
    """Numbers in a fixed order; finds the next larger one among any neighbouring slots, bit by bit."""

    def __init__(self, numbers: np.ndarray):
        self.levels = []
        for bit in reversed(range(int(numbers.max(initial=0)).bit_length())):
            zero = numbers >> bit & 1 == 0
            self.levels.append((bit, np.append(0, np.cumsum(zero)).astype(np.int32)))
            numbers = np.concatenate([numbers[zero], numbers[~zero]])

    def _descend(self, zeros: np.ndarray, low: np.ndarray, high: np.ndarray, one: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return (np.where(one, low - zeros[low] + zeros[-1], zeros[low]), np.where(one, high - zeros[high] + zeros[-1], zeros[high]))

    def successor(self, low: np.ndarray, high: np.ndarray, least: np.ndarray) -> np.ndarray:
        """The smallest number of at least ``least`` in the slots from ``low`` to before ``high``; -1 if there is none."""
        below, a, b = np.zeros(len(low), np.int64), low, high
        for bit, zeros in self.levels:
            one = least >> bit & 1 == 1
            below += np.where(one, zeros[b] - zeros[a], 0)
            a, b = self._descend(zeros, a, b, one)
        found = (below < high - low) & (least >> len(self.levels) == 0)
        rank, value, a, b = below, np.zeros(len(low), np.int64), low, high
        for bit, zeros in self.levels:
            inside = zeros[b] - zeros[a]
            one = rank >= inside
            value |= one.astype(np.int64) << bit
            rank = np.where(one, rank - inside, rank)
            a, b = self._descend(zeros, a, b, one)
        return np.where(found, value, -1)


def _candidates(ranks: SuffixRanks, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and periods of possible runs; ``starts`` has the begin of each place's text."""
    blocks = []
    for k, (places, low, high) in enumerate(ranks.repeated):
        if 1 << k >= SMALLEST_BLOCK:
            dyadic = (places - starts[places]) % (1 << k) == 0
            blocks.append((places[dyadic], low[dyadic], high[dyadic], np.full(dyadic.sum(), 1 << k)))
    if not blocks or not sum(len(b[0]) for b in blocks):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    place, low, high, size = (np.concatenate(column) for column in zip(*blocks))
    tree = WaveletTree(ranks.order)

    # periods below the smallest block: the next occurrence overlaps the block
    small = size == SMALLEST_BLOCK
    near = tree.successor(low[small], high[small], place[small] + 1)
    hit = (near >= 0) & (near < place[small] + SMALLEST_BLOCK)
    found = [(place[small][hit], (near - place[small])[hit])]

    # periods of one to two blocks: all occurrences in this window form one progression
    one = tree.successor(low, high, place + size)
    hit = (one >= 0) & (one < place + 2 * size)
    place, low, high, size, one = (x[hit] for x in (place, low, high, size, one))
    found.append((place, one - place))
    two = tree.successor(low, high, one + 1)
    hit = (two >= 0) & (two < place + 2 * size)
    place, one, two = place[hit], one[hit], two[hit]
    found.append((place, two - place))
    # The blocks repeat with the progression's own, smaller step. Where that repetition breaks off before the run does,
    # it breaks off again one period later: the period is the distance between these ends, or between the beginnings.
    step = two - one
    start = starts[place]
    for ends in (lambda p: p + ranks.forward(p, p + step), lambda p: p - ranks.backward(p, p + step, start)):
        period = ends(one) - ends(place)
        found.append((place[period > 0], period[period > 0]))
    return tuple(np.concatenate(column) for column in zip(*found))


def find_runs(texts: list[list]) -> list[np.ndarray]:
    """Every text's runs as rows (start, length, period), by start and then period; texts are lists of words."""
    lengths = np.array([len(t) for t in texts], np.int64)
    known: dict = defaultdict(count().__next__)
    words = np.fromiter((known[w] for t in texts for w in t), np.int64, lengths.sum())
    begins = np.cumsum(lengths) - lengths
    text = np.repeat(np.arange(len(texts)), lengths)
    starts = begins[text]
    ranks = SuffixRanks(words, text, starts + lengths[text])
    place, period = _candidates(ranks, starts)
    inside = place + period < (starts + lengths[text])[place]
    place, period = place[inside], period[inside]
    start = place - ranks.backward(place, place + period, starts[place])
    end = place + period + ranks.forward(place, place + period)
    long = end - start >= np.maximum(MIN_WORDS, MIN_PERIODS * period)
    # the smallest of several periods of one stretch comes first
    runs = np.unique(np.stack([start[long], end[long], period[long]], axis=1), axis=0)
    runs = runs[np.append(True, (runs[1:, :2] != runs[:-1, :2]).any(axis=1))[:len(runs)]]
    runs = runs[np.lexsort([runs[:, 2], runs[:, 0]])]
    owner = text[runs[:, 0]]
    rows = np.stack([runs[:, 0] - begins[owner], runs[:, 1] - runs[:, 0], runs[:, 2]], axis=1)
    return np.split(rows, np.searchsorted(owner, np.arange(1, len(texts)))) if texts else []


def _collapse(words: list[bytes], runs: np.ndarray) -> str:
    """The words joined by one space, without those that a run repeats after its first period."""
    if len(runs):
        steps = np.zeros(len(words) + 1, np.int64)
        np.add.at(steps, runs[:, 0] + runs[:, 2], 1)
        np.add.at(steps, runs[:, 0] + runs[:, 1], -1)
        words = compress(words, np.cumsum(steps)[:-1] == 0)
    return b" ".join(words).decode()


_FOUND = T.StructType([*(T.StructField(c, T.ArrayType(T.LongType())) for c in ("start", "length", "period")), T.StructField("collapsed", T.StringType())])


@F.pandas_udf(_FOUND)
def _search(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for texts in batches:
        rows, group, size = [], [], 0
        for k, text in enumerate(texts):
            group.append(text.encode().split())  # bytes are split at ASCII white space only
            size += len(group[-1])
            if size >= WORDS_AT_ONCE or k == len(texts) - 1:
                rows += [(*runs.T, _collapse(words, runs)) for words, runs in zip(group, find_runs(group))]
                group, size = [], 0
        yield pd.DataFrame(rows, columns=["start", "length", "period", "collapsed"])


def periodic_runs(docs: DataFrame) -> DataFrame:
    """The periodic runs of every whole text of ``docs`` and the text without the repetition.

    A word is a stretch of characters other than space, tab and line ends. A run is a stretch of at least 24 words
    in which words q apart are equal, for the smallest such q, that is at least 3 * q long and that neither
    neighbouring word continues. Returns per row doc_id, runs (array of start, length and period in words, numbered from
    0, by start and then period) and collapsed, in which only the first period of each run is left and one space
    stands between words.

    Null texts count as empty and have no runs; repeated rows are repeated; an empty table gives an empty result.
    """
    found = docs.select("doc_id", _search(full_text()).alias("found"))
    return found.select("doc_id", F.arrays_zip(*[F.col(f"found.{c}").alias(c) for c in ("start", "length", "period")]).alias("runs"),
                        F.col("found.collapsed").alias("collapsed"))


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document of ``docs`` its number of runs, the strongest run, and digests of all runs and of the collapsed text.

    The strongest run holds the most periods; of equals, the first and then the one with the shorter period. Its start,
    length, period and exponent_milli (periods in thousandths) are null for a text without runs.
    """
    found = periodic_runs(docs)
    weakness = F.transform("runs", lambda r: F.struct((-r["length"] / r["period"]).alias("weakness"), r["start"].alias("start"),
                                                      r["period"].alias("period"), r["length"].alias("length")))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"), r["period"].cast("string")), F.lit("\n")))
    best = found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), F.array_min(weakness).alias("best"),
                        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
    return best.select("doc_id", "n_runs", "best.start", "best.length", "best.period",
                       F.floor(1000 * F.col("best.length") / F.col("best.period")).alias("exponent_milli"), "runs_sha256", "collapsed_sha256")
