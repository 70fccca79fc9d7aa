"""SentencePiece encoding and decoding with merge-type vocabularies.

The vocabulary defines an encoding by merges: characters are joined, best score first, until no neighbours form
a piece. Instead of merging whole texts, the encoder walks a word from its start and takes the longest piece
found there. A piece may follow another only if merging the two again gives just these two; a row of pieces is the
merged encoding if and only if all its neighbours pass. Where no piece passes, the walk steps back, and the place is
marked so that it is not tried again.
"""

from __future__ import annotations

import os
import re
import unicodedata
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import chain

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from verdant.llm.texts import full_text, read_documents

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
NEVER = float("inf")
#: Encodings of words up to this length are remembered, for this many words and half as many pairs of pieces in each task.
SHORT, REMEMBERED = 32, 1 << 18


def word_pattern(pieces: Iterable[str]) -> re.Pattern:
    """Finds the words of a text, which merges into ``pieces`` never leave.

    A word is a row of letters, their marks and decimal digits, or one of other signs, with the spaces before it.
    Vocabularies whose pieces do not all lie within such words get whole texts as words.
    """
    known = set("".join(pieces)) - {SPACE}
    marks = "".join({c for c in known if unicodedata.category(c)[0] == "M"} | {"\u0301"})
    numerals = "".join({c for c in known if c.isalnum() and not c.isalpha() and not c.isdecimal()} | {"_"})  # signs that \\w takes in
    letters, signs = rf"(?:[^\W{numerals}]+|[{marks}]+)+", rf"(?:[^\w{SPACE}\n{marks}]+|[{numerals}]+)+"
    words = re.compile(rf"{SPACE}*(?:{letters}|{signs})|{SPACE}+|\n")
    return words if all(map(words.fullmatch, pieces)) else re.compile(".+", re.DOTALL)


class PieceEncoder:
    """Encodes by the merges of one model, which must encode unknown characters as bytes."""

    def __init__(self, model: SentencePieceProcessor):
        self.model = model
        size = model.get_piece_size()
        self.bytes = [i for i in range(size) if model.is_byte(i)]
        if len(self.bytes) != 256 or any(map(model.is_unused, range(size))):
            raise ValueError("the model must have a piece for every byte and no unused pieces")
        special = {*self.bytes, *(i for i in range(size) if model.is_control(i) or model.is_unknown(i))}
        self.ids = {model.id_to_piece(i): i for i in range(size) if i not in special}
        self.ranks = {piece: -model.get_score(i) for piece, i in self.ids.items()}
        self.shorter = {piece: next(piece[:n] for n in range(len(piece) - 1, 0, -1) if n == 1 or piece[:n] in self.ids)
                        for piece in self.ids if len(piece) > 1}  # the next shorter piece each begins with; single characters always count
        self.matches = ahocorasick.Automaton()
        for piece in self.shorter:
            self.matches.add_word(piece, len(piece) - 1)
        self.matches.make_automaton()
        self.words = word_pattern(self.ids)
        self.encode_short = lru_cache(REMEMBERED)(self.encode_word)
        self.fits = lru_cache(REMEMBERED // 2)(self.fits)

    def merge(self, text: str) -> list[str]:
        """``text`` by its merges: the best-scored neighbours first, the leftmost of equals."""
        parts = list(text)
        rank = self.ranks.get
        ranks = [rank(a + b, NEVER) for a, b in zip(parts, parts[1:])]
        while ranks and (best := min(ranks)) < NEVER:
            k = ranks.index(best)
            parts[k:k + 2] = [parts[k] + parts[k + 1]]
            del ranks[k]
            if k:
                ranks[k - 1] = rank(parts[k - 1] + parts[k], NEVER)
            if k < len(ranks):
                ranks[k] = rank(parts[k] + parts[k + 1], NEVER)
        return parts

    def fits(self, last: str, piece: str) -> bool:
        """Whether ``piece`` may follow ``last`` (empty at the start of a word)."""
        return self.merge(last + piece) == ([last, piece] if last else [piece])

    def encode_word(self, word: str) -> list[int]:
        size = len(word)
        ends = array("I", range(1, size + 2))  # of the longest piece from each place, which is at least one character
        for last, more in self.matches.iter(word):
            ends[last - more] = last + 1  # longer pieces end later
        failed = bytearray(size // 8 + 1)
        fits, shorter, found, previous, place = self.fits, self.shorter.get, [], "", 0
        piece = word[:ends[0]]
        while place < size:
            end = place + len(piece)
            if fits(previous, piece) and not failed[end >> 3] >> (end & 7) & 1:
                found.append(piece)
                previous, place = piece, end
                piece = word[end:ends[end]]
            elif (less := shorter(piece)) is not None:
                piece = less
            else:
                failed[place >> 3] |= 1 << (place & 7)
                piece = found.pop()  # ends at a failed place now, so a shorter one is next
                previous, place = found[-1] if found else "", place - len(piece)
        try:
            return [self.ids[piece] for piece in found]
        except KeyError:  # characters that are no pieces
            return [i for piece in found for i in ([self.ids[piece]] if piece in self.ids else [self.bytes[b] for b in piece.encode()])]

    def encode(self, text: str) -> list[int]:
        words = self.words.findall(self.model.normalize(text))
        return list(chain.from_iterable(self.encode_short(w) if len(w) <= SHORT else self.encode_word(w) for w in words))


@lru_cache(maxsize=2)
def load_encoder(folder: str | None = None) -> PieceEncoder:
    """The encoder of the model in ``folder``, or in the folder that TOKENIZER_DIR names where the task runs."""
    return PieceEncoder(SentencePieceProcessor(model_file=os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL_FILE)))


def encoded(text: Column, vocabulary: str | None = None) -> Column:
    """Ids of whole texts as array<int>, without begin or end ids; an empty text has none."""

    @F.pandas_udf("array<int>")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = load_encoder(vocabulary)
        for texts in batches:
            yield pd.Series([np.array(encoder.encode(t), np.int32) for t in texts], dtype=object)

    return encode(text)


def decoded(ids: Column, vocabulary: str | None = None) -> Column:
    """The text of an array of ids; bytes that form no character become replacement characters."""

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = load_encoder(vocabulary).model
        for rows in batches:
            yield pd.Series([model.decode(row.tolist()) for row in rows], dtype=object)

    return decode(ids)


def encode_pieces(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """doc_id and ids of every row of ``docs``; null texts count as empty, repeated rows are repeated."""
    return docs.select("doc_id", encoded(full_text(), vocabulary).alias("ids"))


def piece_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's number of pieces, with digests of their ids and of the text they decode to."""

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = load_encoder()
        for texts in batches:
            rows = []
            for text in texts:
                ids = encoder.encode(text)
                rows.append((len(ids), sha256(",".join(map(str, ids)).encode()).hexdigest(), sha256(encoder.model.decode(ids).encode()).hexdigest()))
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return read_documents(spark, folder).select("doc_id", digests(full_text()).alias("d")).select("doc_id", "d.*")
