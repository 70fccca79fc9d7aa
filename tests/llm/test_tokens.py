import os
import random

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from verdant.llm.chunked_bpe import encode_documents, pack, unpack
from verdant.llm.mixing import mix_sources, poisson_distribution, repetition_rates
from verdant.llm.token_counts import length_profile, token_lengths
from verdant.llm.top_products import longest_vectors, search, top_products, whole_vectors

from tests.llm.conftest import prose, table


def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def encoded(docs):
    known = tokenizer()
    return sorted((r.doc_id or 0, known.encode(r.text or "", add_special_tokens=False).ids) for r in docs.collect())


def test_shared_chunks_give_the_ids_of_whole_texts(spark, odd, none):
    rng = random.Random(4)
    shared = [prose(i, 900) for i in range(3)] + ["<|endoftext|> it's\n\n  two  ", " " * 50 + "\n" * 9]
    rows = [(i, "".join(rng.choice([rng.choice(shared), prose(rng.random(), 20), " ", "'", "\n "]) for _ in range(6)), "en", "a") for i in range(40)]
    for docs in (table(spark, rows), odd):
        assert sorted((r.doc_id or 0, list(r.ids)) for r in encode_documents(docs).collect()) == encoded(docs)
    assert encode_documents(none).count() == 0
    assert unpack(pack([])).tolist() == [] and unpack(pack([1, 70_000])).tolist() == [1, 70_000] and unpack(pack([1, 2])).tolist() == [1, 2]


def test_length_profile_matches_sums(odd, none):
    lengths = token_lengths(odd)
    known = [len(ids) for _, ids in encoded(odd)]
    rows = {r.context_limit: r for r in length_profile(lengths).collect()}
    assert set(rows) == set(known)
    for limit, row in rows.items():
        assert row.truncated_tokens == sum(min(n, limit) for n in known) and row.total_tokens == sum(known)
        assert row.docs_over == sum(n > limit for n in known) and row.n_docs == known.count(limit)
        assert abs(row.share_within - sum(n <= limit for n in known) / len(known)) < 1e-12
    assert length_profile(token_lengths(none)).count() == 0


def test_mix_meets_target_weights(spark):
    docs = table(spark, [(i, prose(i, 20), "en", "big" if i % 10 else "small") for i in range(4000)])
    weights = spark.createDataFrame([("big", 1.0), ("small", 1.0)], "source string, weight double")
    mixed = mix_sources(docs, weights, epochs=2.0)
    sizes = {r.source: r.size for r in mixed.groupBy("source").agg(F.sum("n_chars").alias("size")).collect()}
    total = docs.agg(F.sum("n_chars")).first()[0]
    assert abs(sizes["big"] / total - 1) < 0.08 and abs(sizes["small"] / total - 1) < 0.08
    again = mix_sources(docs, weights, epochs=2.0)
    assert sorted(r.doc_id for r in mixed.select("doc_id").collect()) == sorted(r.doc_id for r in again.select("doc_id").collect())


def test_mix_of_odd_rows(odd, none):
    out = mix_sources(odd, epochs=3.0)
    assert out.columns == [*odd.columns, "repetition_rate", "n_copies", "copy_"]
    assert {r.source for r in repetition_rates(odd).collect()} == {"a", "b", "c", None}
    assert mix_sources(none).count() == 0


def test_poisson_distribution():
    for rate in (0.2, 3.0, 900.0):
        steps = np.array(poisson_distribution(rate))
        assert abs((1 - steps).sum() - rate) < 1e-6 * max(1, rate)
    assert poisson_distribution(0.0) == [1.0]


def best(ids, vectors, k):
    out = set()
    for i, own in zip(ids, vectors):
        if i % 10 == 0:
            scores = sorted((-int(own @ v), j) for j, v in zip(ids, vectors) if j != i)[:k]
            out |= {(i, rank + 1, j, -score) for rank, (score, j) in enumerate(scores)}
    return out


def test_longest_vectors_are_ranked_in_parts(spark):
    vectors = spark.range(5000).selectExpr("id as vec_id", "int(id % 2) as size", "double(id * 7919 % 1000) as length")
    found = longest_vectors(vectors, 20, 40)
    rows = sorted((r.size, -r.length, r.vec_id) for r in vectors.collect())
    assert sorted((r.size, -r.length, r.vec_id) for r in found.collect()) == [r for n in (0, 1) for r in [x for x in rows if x[0] == n][:20]]
    # 40 parts, then 3, then 1
    assert found._jdf.queryExecution().optimizedPlan().toString().count("row_number()") >= 3


def test_top_products_match_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = (rng.normal(size=(900, 6)) * rng.lognormal(4, 2, size=(900, 1))).astype(int)
    vectors[100:130] = vectors[100]  # ties
    vectors[5] = 0
    vectors[200:500:7] = vectors[10] * 3 + rng.integers(-2, 3, (43, 6))  # steep local thresholds
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, vector array<long>")
    found = top_products(table, F.col("vec_id") % 10 == 0, k=7).collect()
    assert {(r.query_id, r["rank"], r.vec_id, r.score) for r in found} == best(range(900), vectors, 7)


def test_vectors_that_take_no_part(spark):
    rows = [(0, [0.5, -0.5]), (1, [1.0, 0.0]), (2, None), (3, [None, 1.0]), (4, [float("nan"), 1.0]), (5, [float("inf"), 1.0]), (None, [1.0, 1.0]), (1, [1.0, 0.0]), (7, [1.0])]
    vectors = whole_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    assert {r.vec_id: r.vector for r in vectors.collect()} == {0: [512, -512], 1: [1024, 0], 7: [1024]}
    found = top_products(vectors, F.col("vec_id") == 0).collect()
    assert [tuple(r) for r in found] == [(0, 1, 1, 512 * 1024)]
    assert top_products(vectors.limit(0), F.lit(True)).count() == 0


def test_search_with_large_numbers():
    big = np.array([[2 ** 30, 1], [2 ** 30, 2], [2 ** 30, 3]])
    assert search(big[:1], np.array([0]), np.array([np.iinfo(np.int64).min]), big, np.arange(3), 2) == [(0, 2, 2 ** 60 + 3), (0, 1, 2 ** 60 + 2)]
