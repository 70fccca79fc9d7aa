"""Which cells really lost vegetation: an exact rank test of two summers per cell, corrected for testing many cells.

Clouds leave a cell few readings a summer, so some cells differ between two summers by chance. The test asks how
many ways to divide a cell's readings between the summers show as clear a fall as the real one. Among millions
of cells many pass such a test by luck, so the share of false finds is controlled (Benjamini-Hochberg).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from verdant.operators.ranking import sorted_positions
from verdant.session import ensure_checkpoint_dir

#: Largest adjusted p-value that counts as a loss, and decimals at which readings are equal.
LEVEL, DECIMALS = 0.05, 6
#: Parts into which the sorted p-values are cut for the correction.
PARTS = 256


@lru_cache(maxsize=4096)
def _chances(ties: tuple[int, ...], size: int) -> np.ndarray:
    """Chance, by doubled rank sum s, that ``size`` of the pooled readings drawn at random have a rank sum of at least s / 2.

    ``ties`` holds the numbers of equal readings in ascending order of value; equal readings share their mean rank.
    """
    counts = np.array(ties)
    ranks = np.repeat(2 * np.cumsum(counts) - counts + 1, counts)
    ways = np.zeros((size + 1, int(ranks.sum()) + 1))
    ways[0, 0] = 1
    for rank in ranks:
        ways[1:, rank:] += ways[:-1, :-rank].copy()
    return ways[size, ::-1].cumsum()[::-1] / ways[size].sum()


def fall_test(earlier: np.ndarray, later: np.ndarray) -> tuple[float, float]:
    """Median difference over all pairs of readings, and the exact chance of a fall at least as clear."""
    values, places, counts = np.unique(np.concatenate([earlier, later]), return_inverse=True, return_counts=True)
    doubled = (2 * np.cumsum(counts) - counts + 1)[places[:len(earlier)]].sum()
    return float(np.median(np.subtract.outer(later, earlier))), float(_chances(tuple(counts.tolist()), len(earlier))[doubled])


@F.pandas_udf(T.StructType().add("typical_change", T.DoubleType()).add("p_value", T.DoubleType()))
def _tested(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
    for earlier, later in batches:
        yield pd.DataFrame([fall_test(a, b) for a, b in zip(earlier, later)], columns=["typical_change", "p_value"])


def adjusted_p_values(tests: DataFrame) -> DataFrame:
    """``p_value`` and ``adjusted_p`` (Benjamini-Hochberg) of every different p-value of ``tests``.

    The least bound among larger p-values is found inside equal parts of the sorted values first, then over the parts' own least ones.
    """
    n_tests = tests.count()
    upto = F.col("_start") + F.col("_n")
    bounds = sorted_positions(tests.select("p_value"), ["p_value"]).select(
        "p_value", (n_tests * F.col("p_value") / upto).alias("bound"), F.floor(F.col("_start") * PARTS / F.lit(max(n_tests, 1))).alias("part"))
    beyond = Window.orderBy(F.desc("part")).rowsBetween(Window.unboundedPreceding, -1)
    parts = bounds.groupBy("part").agg(F.min("bound").alias("least")).select("part", F.min("least").over(beyond).alias("beyond"))
    inside = F.min("bound").over(Window.partitionBy("part").orderBy(F.desc("p_value")))
    return bounds.withColumn("inside", inside).join(parts, "part").select(
        "p_value", F.least(F.lit(1.0), "inside", "beyond").alias("adjusted_p"))


def loss_significance(obs: DataFrame, compared: DataFrame, earlier: int = 2025, later: int = 2026) -> DataFrame:
    """The typical change, p-values and verdict of every cell in ``compared`` that has summer readings in both years.

    A cell has at most a few dozen readings a summer, so each is tested whole.
    """
    ensure_checkpoint_dir(obs.sparkSession)
    reading = F.round("ndvi_mean", DECIMALS)
    summers = obs.where("in_summer_window and ndvi_mean is not null").join(compared.select("cell_idx"), "cell_idx", "left_semi").groupBy("cell_idx").agg(
        F.collect_list(F.when(F.col("year") == earlier, reading)).alias("earlier"), F.collect_list(F.when(F.col("year") == later, reading)).alias("later"))
    both = summers.where((F.size("earlier") > 0) & (F.size("later") > 0))
    tests = both.select("cell_idx", _tested("earlier", "later").alias("test")).select("cell_idx", "test.*").checkpoint()
    return tests.join(adjusted_p_values(tests), "p_value").select(
        "cell_idx", "typical_change", "p_value", "adjusted_p", (F.col("adjusted_p") <= LEVEL).alias("is_loss"))
