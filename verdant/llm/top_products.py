"""Exact top-k search by inner product, with vectors in buckets of like length.

A product is at most the product of both lengths. Vectors are searched from the longest to the
shortest in small buckets. For a query whose k-th best score so far is s, a bucket with longest vector l can only add a vector
whose angle has a cosine of s / (length of the query * l) or more. Above 1 the query is done. Where this local
threshold is high, the query's largest coordinate bounds that of the vectors, and few are left; where it
is low, only the vectors' lengths prune. Products of what is left are computed in full.

A first pass over the longest vectors of all gives every query a score to start from.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from verdant.llm.texts import stored

#: Vectors and queries that one task compares, and vectors in a bucket of like length.
VECTORS, QUERIES, BUCKET = 32_768, 2048, 256
#: Parts whose longest vectors are ranked together.
MERGED = 16
#: From this local threshold on, one coordinate prunes better than length.
STEEP = 0.9
#: Room for rounding in bounds; products themselves are exact.
SLACK = 1e-9


def _products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Integer products; by floating point where that is exact."""
    largest = np.sqrt(float((queries.astype(float) ** 2).sum(1).max(initial=0)) * float((vectors.astype(float) ** 2).sum(1).max(initial=0)))
    if largest < 2 ** 52:
        return (queries.astype(float) @ vectors.T.astype(float)).astype(np.int64)
    return queries @ vectors.T


def search(queries: np.ndarray, query_ids: np.ndarray, start: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> list[tuple[int, int, int]]:
    """(query, vector, score) of each query's k best vectors with a score of ``start`` or more; ties go to smaller ids.

    A vector with the query's own id is no result.
    """
    lengths, reach = np.sqrt((vectors.astype(float) ** 2).sum(1)), np.sqrt((queries.astype(float) ** 2).sum(1))
    order = np.argsort(-lengths, kind="stable")
    vectors, ids, lengths = vectors[order], ids[order], lengths[order]
    focus = np.abs(queries).argmax(1) if queries.shape[1] else np.zeros(len(queries), int)
    best: list[list[tuple[int, int]]] = [[] for _ in queries]  # (-score, id), sorted
    least = start.astype(float)
    for at in range(0, len(vectors), BUCKET):
        part, part_ids, part_lengths = vectors[at:at + BUCKET], ids[at:at + BUCKET], lengths[at:at + BUCKET]
        bound = reach * part_lengths[0]
        active = np.flatnonzero(bound * (1 + SLACK) + SLACK >= least)
        if not len(active):
            continue
        cosine = np.divide(least[active], bound[active], out=np.full(len(active), -1.0), where=bound[active] > 0)
        able = part_lengths[None, :] * reach[active, None] * (1 + SLACK) + SLACK >= least[active, None]
        for row in np.flatnonzero(cosine >= STEEP):
            q, t = active[row], min(cosine[row], 1.0)
            own = queries[q, focus[q]] / reach[q]
            spread = np.sqrt((1 - t * t) * max(0.0, 1 - own * own))
            # only vectors at an angle below the threshold's can have this coordinate this close to the query's
            toward = np.sign(own) * part[:, focus[q]]
            able[row] &= toward >= part_lengths * (abs(own) * t - spread - 1e-6)
        wanted = np.flatnonzero(able.any(axis=1))
        kept = np.flatnonzero(able.any(axis=0))
        scores = _products(queries[active[wanted]], part[kept])
        hits = able[np.ix_(wanted, kept)] & (scores >= least[active[wanted], None]) & (part_ids[kept][None, :] != query_ids[active[wanted], None])
        for row in np.flatnonzero(hits.any(axis=1)):
            q, columns = active[wanted[row]], np.flatnonzero(hits[row])
            best[q] = sorted(best[q] + list(zip((-scores[row, columns]).tolist(), part_ids[kept[columns]].tolist())))[:k]
            if len(best[q]) == k:
                least[q] = max(least[q], -best[q][-1][0])
    return [(int(q), i, -score) for q, found in zip(query_ids, best) for score, i in found]


def _matrix(column: pd.Series) -> np.ndarray:
    return np.array(column.tolist(), np.int64).reshape(len(column), -1)


def whole_vectors(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """vec_id and vector: components times ``scale``, rounded down.

    Rows without an id or a vector, or with a null or non-finite component, are left out. Of rows that
    repeat an id, the smallest vector counts.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = embeddings.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()).where(finite)
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    return usable.select("vec_id", whole.alias("vector")).groupBy("vec_id").agg(F.min("vector").alias("vector"))


def longest_vectors(vectors: DataFrame, most: int, parts: int) -> DataFrame:
    """The ``most`` longest vectors of each size.

    They are ranked within ``parts`` hashed parts first, and what is left in ever fewer parts, so no task sees all vectors.
    """
    while True:
        part = F.pmod(F.xxhash64("vec_id"), F.lit(parts))
        place = F.row_number().over(Window.partitionBy("size", part).orderBy(F.desc("length"), "vec_id"))
        vectors = vectors.withColumn("place", place).where(F.col("place") <= most).drop("place")
        if parts == 1:
            return vectors
        parts = -(-parts // MERGED)


def top_products(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """The k vectors with the largest inner product for each query, among all others.

    ``vectors`` has vec_id and vector (integers); ``is_query`` picks the queries. Returns query_id, rank (from 1), vec_id and score. Equal scores
    are ranked by vec_id. Queries with fewer than k other vectors get all of them. Only vectors with as many components are compared. Scores must fit 64 bits.

    Queries and vectors are dealt into blocks; every pair of blocks is one task's work, and its k best per query are merged.
    """
    vectors = stored(vectors.withColumns({"size": F.size("vector"), "length": F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x)}), "vectors")
    queries = vectors.where(is_query)
    vector_blocks, query_blocks = (max(1, -(-table.count() // most)) for table, most in ((vectors, VECTORS), (queries, QUERIES)))

    # at most one bucket's worth of vectors for each size, so they can be sent to every task
    first: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for size, rows in longest_vectors(vectors, 4 * BUCKET, vector_blocks).select("size", "vec_id", "vector").toPandas().groupby("size"):
        first[int(size)] = _matrix(rows["vector"]), rows["vec_id"].to_numpy()

    lowest = np.iinfo(np.int64).min

    def start(size: pd.Series, ids: pd.Series, own: pd.Series) -> pd.Series:
        out = pd.Series(lowest, index=size.index, dtype="int64")
        for n, rows in size.groupby(size).groups.items():
            others, other_ids = first[int(n)]
            scores = _products(_matrix(own[rows]), others)
            scores[other_ids[None, :] == ids[rows].to_numpy()[:, None]] = lowest
            if scores.shape[1] >= k:
                out[rows] = np.partition(scores, -k, axis=1)[:, -k]
        return out

    queries = queries.withColumn("start", F.pandas_udf(start, "long")("size", "vec_id", "vector"))
    block = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = vectors.withColumn("vector_block", block(vector_blocks)).withColumn("query_block", every(query_blocks))
    right = queries.withColumn("query_block", block(query_blocks)).withColumn("vector_block", every(vector_blocks))

    def compare(others: pd.DataFrame, own: pd.DataFrame) -> pd.DataFrame:
        found = search(_matrix(own["vector"]), own["vec_id"].to_numpy(), own["start"].to_numpy(), _matrix(others["vector"]), others["vec_id"].to_numpy(), k) if len(own) and len(others) else []
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"]).astype("int64")

    keys = ["size", "vector_block", "query_block"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(compare, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches of every hundredth embedding among all embeddings."""
    embeddings = spark.read.parquet(f"{folder.rstrip('/')}/embeddings.parquet")
    return top_products(whole_vectors(embeddings), F.col("vec_id") % 100 == 0)
