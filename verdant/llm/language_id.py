"""Language identification in two steps: the family first, then the language.

Close languages share most of their letter sequences, so what tells a family from the
others hides what tells its members apart. One linear machine per family picks
the family; inside it, one machine per pair of languages votes.

Features are hashed three-byte sequences of the whole lower-cased text, counted, damped by a square
root and scaled to length 1. The machines are fitted on at most ``SAMPLE`` labelled texts.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from verdant.llm.linear_svm import fit_linear_svm
from verdant.llm.texts import decompress, full_text, read_documents, unused_name

#: Labelled texts used for fitting, over all languages.
SAMPLE = 4000
BUCKETS = 4096
UNDETERMINED = "und"
#: From this score on, the language found in a text replaces another one given for it.
CERTAIN = 0.95

#: ISO 639-1 codes of closely related languages. A language not listed is a family of its own.
FAMILIES = {
    "germanic": "af da de en is nl no sv",
    "romance": "ca es fr gl it pt ro",
    "slavic": "be bg cs hr mk pl ru sk sl sr uk",
    "uralic": "et fi hu",
    "turkic": "az kk tr uz",
    "indic": "bn gu hi mr ne pa ur",
}
FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes.split()}

#: ASCII bytes that are no letters count as a space.
_LETTERS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def letter_features(text: str) -> np.ndarray:
    codes = np.frombuffer(f" {text.lower()} ".encode(errors="replace").translate(_LETTERS), np.uint8).astype(np.uint32)
    hashed = (codes[:-2] * np.uint32(0x9E3779B1) + codes[1:-1] * np.uint32(0x85EBCA6B) + codes[2:] * np.uint32(0xC2B2AE35)) >> np.uint32(20)
    counts = np.sqrt(np.bincount(hashed, minlength=BUCKETS).astype(np.float32))
    return counts / max(float(np.sqrt(counts @ counts)), 1e-9)


@F.pandas_udf(T.BinaryType())
def _packed_features(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """Compressed, as most of a text's features are zero."""
    compress = zstandard.ZstdCompressor().compress
    for texts in batches:
        yield pd.Series([compress(letter_features(t).astype(np.float32).tobytes()) for t in texts], dtype=object)


def letters_in(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


@dataclass
class LanguageModel:
    families: dict[str, list[str]]
    family_weights: np.ndarray
    pair_weights: dict[tuple[str, str], np.ndarray]

    def predict(self, text: str | None) -> tuple[str, float]:
        if not self.families or not letters_in(text):
            return UNDETERMINED, 0.0
        x = np.append(letter_features(text), np.float32(1))
        margins = 3 * (self.family_weights @ x)
        odds = np.exp(margins - margins.max())
        best = int(margins.argmax())
        languages, sure = list(self.families.values())[best], float(odds[best] / odds.sum())
        votes = dict.fromkeys(languages, 0.0)
        for first, second in combinations(languages, 2):
            leaning = 1 / (1 + float(np.exp(-3 * (self.pair_weights[first, second] @ x))))
            votes[first] += leaning
            votes[second] += 1 - leaning
        language = max(votes, key=votes.get)
        return language, sure * (votes[language] / (len(languages) - 1) if len(languages) > 1 else 1.0)


def fit_language_model(labelled: DataFrame, sample: int = SAMPLE) -> LanguageModel:
    """Fit on (text, lang) rows; rows without a text or a language are passed over.

    About ``sample`` different texts are used, the same number of each language where there are enough; they are
    picked by a hash of the text. Copies count once.
    """
    labelled = labelled.where(F.col("lang").isNotNull() & (F.char_length("text") > 0)).select("text", "lang")
    sizes = {r["lang"]: r["count"] for r in labelled.select("lang", F.xxhash64("text")).distinct().groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel({}, np.zeros((0, BUCKETS + 1), np.float32), {})
    each = sample / len(sizes)
    share = F.create_map(*[F.lit(v) for lang, n in sizes.items() for v in (lang, min(1.0, each / n))])
    chosen = labelled.withColumn("text_hash", F.xxhash64("text")).where(F.pmod("text_hash", F.lit(1_000_003)) < share[F.col("lang")] * 1_000_003)
    # the texts stay where they are; only their features, which are of fixed size, come to the driver
    picked = chosen.dropDuplicates(["lang", "text_hash"]).select("lang", "text_hash", _packed_features("text").alias("features")).collect()
    picked.sort(key=lambda r: (r["lang"], r["text_hash"]))
    x = np.empty((len(picked), BUCKETS), np.float32)
    for row, r in zip(x, picked):
        row[:] = np.frombuffer(decompress(r["features"]), np.float32)
    langs = np.array([r["lang"] for r in picked], object)
    families: dict[str, list[str]] = {}
    for lang in sorted(set(langs)):
        families.setdefault(FAMILY_OF.get(lang, lang), []).append(lang)
    family_weights = np.array([fit_linear_svm(x, np.isin(langs, own)) for own in families.values()])
    pairs = {}
    for own in families.values():
        for first, second in combinations(own, 2):
            rows = np.isin(langs, [first, second])
            pairs[first, second] = fit_linear_svm(x[rows], langs[rows] == first)
    return LanguageModel(families, family_weights, pairs)


def identify_language(model: LanguageModel | HalvedModel, text: Column) -> Column:
    """Struct of lang_pred and score (0 to 1) for every whole text; texts without a letter are ``und`` with score 0."""

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([model.predict(t) for t in texts], columns=["lang_pred", "score"])

    return predict(text)


def held_out(share: int, rest: int) -> Column:
    """Rows kept out of fitting: those whose id, as text, has checksum ``rest`` modulo ``share``."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % share == rest


@dataclass
class HalvedModel:
    """Two models, each fitted without the texts that it judges, so that no text is judged by what was learned from its own label."""
    models: list[LanguageModel]

    @staticmethod
    def half(text: Column) -> Column:
        return F.crc32(text.cast("binary")) % 2

    def predict(self, text: str) -> tuple[str, float]:
        return self.models[zlib.crc32(text.encode(errors="replace")) % 2].predict(text)

    def known(self) -> list[str]:
        """Languages that both models can tell."""
        first, second = ({code for codes in m.families.values() for code in codes} for m in self.models)
        return sorted(first & second)


def fit_halved_model(labelled: DataFrame) -> HalvedModel:
    first, second = (fit_language_model(labelled.where(HalvedModel.half(full_text()) != k)) for k in (0, 1))
    return HalvedModel([first if first.families else second, second if second.families else first])  # few texts may all lie in one half


def drop_unidentified(docs: DataFrame) -> DataFrame:
    """``docs`` without the rows whose text has no language (null, empty or without letters), with ``lang`` set right.

    What is dropped depends on the text alone, so a table without any ``lang`` keeps its texts. Every text's language is found by
    a model of the labelled texts, if there are any. It fills a missing ``lang`` and replaces one that the text clearly
    contradicts; all other values stay.
    """
    model = fit_halved_model(docs)
    found = identify_language(model, full_text())
    language = F.nullif(found["lang_pred"], F.lit(UNDETERMINED))
    contradicted = F.col("lang").isin(model.known()) & (found["score"] >= CERTAIN)
    return docs.where(full_text().rlike(r"\p{L}")).withColumn("lang", F.when(contradicted, language).otherwise(F.coalesce("lang", language)))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from four fifths of the documents."""
    docs = read_documents(spark, folder)
    away = held_out(5, 0)
    model = fit_language_model(docs.where(~away))
    return docs.select("doc_id", away.alias("held_out"), identify_language(model, full_text()).alias("found")).select("doc_id", "held_out", "found.*")
