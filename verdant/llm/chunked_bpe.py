"""BPE encoding that encodes text shared between documents once.

Texts are cut where a rolling hash of the last characters has a given remainder. The cuts depend on
content only, so a passage copied into another document gives the same chunks there. A chunk found in several texts is encoded
for one of them and its ids are handed to the others.

Chunks cut words in two, so the ids near a cut are not those of the whole text. Merges never cross
the step from a visible character to white space. Between the first and the last such step of a chunk
its ids hold in any text; the characters around a cut, from the last step before it to the first after
it, are encoded again.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tiktoken import Encoding

from verdant.llm.bpe import encode, load_bpe
from verdant.llm.texts import compressed, decompress, full_text, read_documents, stored, text_key

#: Characters the rolling hash looks at, and the mean length of a chunk.
WINDOW, MEAN_CHUNK = 32, 1024

#: From a visible character to a space or line end; merges never cross it.
_STEP = re.compile(r"(?<=\S)(?=[ \n])")


def cut_points(text: str) -> list[int]:
    """Where chunks begin and end, with 0 and the length of the text."""
    n = len(text)
    if n <= WINDOW:
        return [0, n]
    rolling = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    factor, width = np.uint64(0x9E3779B97F4A7C15), 1
    while width < WINDOW:
        with np.errstate(over="ignore"):
            rolling = rolling[:-width] * factor + rolling[width:]
            factor *= factor
        width *= 2
    cuts = np.flatnonzero((rolling >> np.uint64(40)) % MEAN_CHUNK == 0) + WINDOW
    return [0, *cuts[cuts < n].tolist(), n]


def steady_part(chunk: str) -> tuple[int, int]:
    """The part of a chunk whose ids are the same in any text: from its first step to white space to its last."""
    steps = [m.start() for m in _STEP.finditer(chunk)]
    return (steps[0], steps[-1]) if steps else (0, 0)


def pack(ids: list[int]) -> bytes:
    """Ids as bytes: two for each after a leading mark where all are small, else four."""
    whole = np.array(ids, np.uint32)
    return whole.tobytes() if whole.max(initial=0) > 0xFFFF else b"\0" + whole.astype(np.uint16).tobytes()


def unpack(packed: bytes) -> np.ndarray:
    return np.frombuffer(packed, np.uint16, offset=1) if len(packed) % 2 else np.frombuffer(packed, np.uint32)


def _chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        out = []
        for key, text in zip(rows["text_key"], rows["text"]):
            cuts = cut_points(text)
            out += [(key, start, end, xxhash.xxh3_128_digest(text[start:end].encode(errors="surrogatepass"))) for start, end in zip(cuts, cuts[1:]) if end > start]
        yield pd.DataFrame(out, columns=["text_key", "start", "end", "chunk_key"])


def _split_at_loans(bpe: Encoding, text: str, shared: list) -> tuple[list[tuple[bytes | None, list[int]]], list[tuple[bytes, list[int]]]]:
    """The text as pieces, each a run of ids or the key of a borrowed chunk, and the chunks encoded here for other texts."""
    pieces: list[tuple[bytes | None, list[int]]] = []
    lent, own, done = [], [], 0
    for chunk in shared:
        first, last = (chunk["start"] + p for p in steady_part(text[chunk["start"]:chunk["end"]]))
        if first == last:
            continue
        own += encode(bpe, text[done:first])  # repairs the join: from the last step before the cut to the first one after it
        if chunk["owned"]:
            ids = encode(bpe, text[first:last])
            lent.append((chunk["chunk_key"], ids))
            own += ids
        else:
            pieces += [(None, own), (chunk["chunk_key"], [])]
            own = []
        done = last
    return [*pieces, (None, own + encode(bpe, text[done:]))], lent


def encode_texts(texts: DataFrame, vocabulary: str | None = None, result: Callable[[np.ndarray], tuple] | None = None, schema: str = "ids array<int>") -> DataFrame:
    """Encode each distinct text of ``texts`` (text_key, text).

    Returns text_key and the columns of ``schema``, which ``result`` makes of a text's ids in the task that puts
    them together; without it, the ids themselves. An empty text has no ids; an empty table gives an empty result.

    Whole texts move once, compressed, to drop copies and meet the list of their shared chunks.
    """
    names = [c.strip().split(" ")[0] for c in schema.split(",")]
    finish = result or (lambda ids: (ids.astype(np.int32),))

    def encode_pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe, blank = load_bpe(vocabulary), (None,) * len(names)
        for rows in batches:
            out = []
            for key, packed, shared in zip(rows["text_key"], rows["packed"], rows["shared"]):
                pieces, lent = _split_at_loans(bpe, decompress(packed).decode(errors="surrogatepass"), [] if shared is None else shared)
                out += [(None, None, chunk, pack(ids), *blank) for chunk, ids in lent]
                if len(pieces) == 1:
                    out.append((key, None, None, None, *finish(np.array(pieces[0][1], np.uint32))))
                else:
                    out += [(key, place, chunk, None if chunk else pack(ids), *blank) for place, (chunk, ids) in enumerate(pieces)]
            yield pd.DataFrame(out, columns=["text_key", "place", "chunk_key", "ids_packed", *names]).astype({"place": "Int32"})

    def join_pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            yield pd.DataFrame([(key, *finish(np.concatenate([unpack(p["ids_packed"]) for p in pieces]))) for key, pieces in zip(rows["text_key"], rows["pieces"])],
                               columns=["text_key", *names])

    # copies of a text give the same chunks, and are left out before they are counted
    chunks = stored(texts.mapInPandas(_chunks, "text_key binary, start int, end int, chunk_key binary").distinct(), "chunks")
    owners = chunks.groupBy("chunk_key").agg(F.count("*").alias("n"), F.min(F.struct("text_key", "start")).alias("owner")).where("n > 1").drop("n")
    shared = chunks.join(owners, "chunk_key").groupBy("text_key").agg(F.array_sort(F.collect_list(
        F.struct("start", "end", "chunk_key", (F.struct("text_key", "start") == F.col("owner")).alias("owned")))).alias("shared"))
    distinct = texts.select("text_key", compressed("text").alias("packed")).dropDuplicates(["text_key"])
    pieces = stored(distinct.join(shared, "text_key", "left").mapInPandas(
        encode_pieces, f"text_key binary, place int, chunk_key binary, ids_packed binary, {schema}"), "pieces")

    whole = pieces.where("text_key is not null and place is null").select("text_key", *names)
    lent = pieces.where("text_key is null").select("chunk_key", "ids_packed")
    parts = pieces.where("place is not null").select("text_key", "place", "chunk_key", "ids_packed")
    borrowed = parts.where("chunk_key is not null").drop("ids_packed").join(lent, "chunk_key")
    joined = parts.where("chunk_key is null").unionByName(borrowed).groupBy("text_key").agg(
        F.array_sort(F.collect_list(F.struct("place", "ids_packed"))).alias("pieces"))
    return whole.unionByName(joined.mapInPandas(join_pieces, f"text_key binary, {schema}"))


def encode_documents(docs: DataFrame, vocabulary: str | None = None, result: Callable[[np.ndarray], tuple] | None = None, schema: str = "ids array<int>") -> DataFrame:
    """doc_id and the columns of ``encode_texts`` for every row of ``docs``; null texts count as empty, repeated rows are repeated."""
    named = docs.select("doc_id", text_key(full_text()).alias("text_key"), full_text().alias("text"))
    return named.drop("text").join(encode_texts(named, vocabulary, result, schema), "text_key").drop("text_key")


def token_digests(vocabulary: str | None = None) -> Callable[[np.ndarray], tuple[int, str, str]]:
    """For ``encode_texts``: the number of ids, the SHA-256 of their decimal list and that of the text decoded from them."""

    def digests(ids: np.ndarray) -> tuple[int, str, str]:
        listed = ids.tolist()
        text = load_bpe(vocabulary).decode_bytes(listed)
        return len(listed), hashlib.sha256(",".join(map(str, listed)).encode()).hexdigest(), hashlib.sha256(text).hexdigest()
    return digests


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's number of tokens, with digests of its ids and of the text they decode to."""
    return encode_documents(read_documents(spark, folder), result=token_digests(), schema="n_tokens long, ids_sha256 string, decoded_sha256 string")
