import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

from verdant.llm.fill_in_middle import RankIndex, character_offsets, fill_in_middle, rearranged_documents, restored_text

from tests.llm.conftest import prose, table


def expected(doc_id, text):
    """The rearranged text by plain slicing."""
    text = text or ""
    digest = hashlib.sha256(f"1:{'null' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k:8 * k + 8], 16) for k in range(4)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return "plain", None, None, text
    a, b = sorted(x % (len(text) + 1) for x in h[:2])
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h[3] % 100 < 20:
        return "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_matches_slicing_and_is_restored(spark, odd, none):
    rng = random.Random(3)
    rows = [(i, "".join(rng.choice(["a", "é", "漢", "🙂", " ", "\n", "<", "P>", "x<S", "word "]) for _ in range(rng.randrange(60))), "en", "a") for i in range(400)]
    rows += [(1000, "with <M> inside", "en", "a"), (1001, "<P>", "en", "a"), (1002, "🙂", "en", "a")]
    for docs in (table(spark, rows), odd):
        out = fill_in_middle(docs).withColumn("restored", restored_text(F.col("output"), F.col("form"))).collect()
        known = [(r.doc_id, r.text or "") for r in docs.collect()]
        assert sorted((str(r.doc_id), r.restored) for r in out) == sorted((str(i), t) for i, t in known)
        assert sorted(map(str, ((r.doc_id, r.n, r.form, r.prefix_chars, r.middle_chars, r.output) for r in out))) == sorted(
            str((i, len(t), *expected(i, t))) for i, t in known)
    assert {r.form for r in fill_in_middle(table(spark, rows)).select("form").distinct().collect()} == {"plain", "psm", "spm"}
    assert fill_in_middle(none).count() == 0


def test_index_gives_every_offset():
    rng = random.Random(5)
    mixed = "".join(rng.choice(["a" * 300, "漢", "é" * 40, "🙂" * 90]) for _ in range(900))
    for text in ("", "a", "é", prose(1, 9000), mixed, "a" * 9000 + "🙂" * 9000):
        offsets = character_offsets(text.encode())
        assert offsets.tolist() == np.cumsum([0, *(len(c.encode()) for c in text)]).tolist()
        index = RankIndex(offsets)
        assert (index.offsets(np.arange(len(offsets))) == offsets).all()
    assert len(RankIndex(character_offsets(b"a" * 100_000)).starts) == 1 < len(RankIndex(character_offsets(mixed.encode())).starts)


def test_digests(spark, work):
    rows = [(i, prose(i, 30) if i % 7 else None, "en", "a") for i in range(60)]
    table(spark, rows).write.parquet(f"{work}/documents.parquet")
    found = {r.doc_id: r for r in rearranged_documents(spark, work).collect()}
    for i, text, *_ in rows:
        form, first, middle, output = expected(i, text)
        assert (found[i].form, found[i].prefix_chars, found[i].middle_chars) == (form, first, middle)
        assert found[i].output_sha256 == hashlib.sha256(output.encode()).hexdigest()
        assert found[i].restored_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
