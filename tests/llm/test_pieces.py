import hashlib
import os
import random

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from verdant.llm.piece_encoding import MODEL_FILE, decoded, encode_pieces, load_encoder, piece_digests

from tests.llm.conftest import prose, table


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))


def test_random_texts_encode_like_the_library(library):
    encoder, rng = load_encoder(), random.Random(6)
    pieces = list(encoder.ids)
    parts = ["▁", " ", "   ", "\n", "\t", "a", "b", "the", "ing", "é", "漢字", "🙂", "\x00", "́", "नम", "20", "'s", ").", "²", "_", "<s>", "<0x0A>", "aaa"]
    for _ in range(8000):
        text = "".join(rng.choice(pieces).replace("▁", " ") if rng.random() < 0.4 else rng.choice(parts) for _ in range(rng.randrange(15)))
        assert encoder.encode(text) == library.encode(text), text


def test_long_words(library):
    for word in ("x" * 50_000, "漢字🙂" * 9000, "ab" * 20_000 + "c", " " * 3000, "\n" * 3000, ")(" * 5000):
        assert load_encoder().encode(word) == library.encode(word)


def test_tables_of_odd_rows(odd, none, library):
    out = encode_pieces(odd).withColumn("text", decoded(F.col("ids"))).collect()
    known = [(r.doc_id, library.encode(r.text or "")) for r in odd.collect()]
    assert sorted(map(str, ((r.doc_id, r.ids, r.text) for r in out))) == sorted(str((i, ids, library.decode(ids))) for i, ids in known)
    assert encode_pieces(none).count() == 0


def test_digests(spark, work, library):
    rows = [(i, prose(i, 40) if i % 7 else None, "en", "a") for i in range(40)]
    table(spark, rows).write.parquet(f"{work}/documents.parquet")
    found = {r.doc_id: r for r in piece_digests(spark, work).collect()}
    for i, text, *_ in rows:
        ids = library.encode(text or "")
        assert tuple(found[i]) == (i, len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(), hashlib.sha256((text or "").encode()).hexdigest())
