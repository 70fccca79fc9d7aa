"""Toxicity scores: boosted trees over a few dense features, with isotonic calibration.

The lexicon is learned too: words and word beginnings that toxic texts hold far more often than
clean ones. One part of the labelled sample gives the lexicon, the second fits the trees and
the third calibrates their scores, so that no step is judged on rows it has seen.
"""

from __future__ import annotations

import re
import string
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from verdant.llm.language_id import held_out
from verdant.llm.texts import full_text, read_documents, stored

#: Labelled texts used for learning, and terms in the learned lexicon.
SAMPLE, TERMS = 20_000, 3000
#: Tenths into which each kind of label is dealt: four for the lexicon, four for the trees, two for the calibration.
PARTS = 10
#: A term needs this many toxic texts, and these odds against clean ones.
SUPPORT, ODDS = 5, 8.0
#: A predicted text scores at least this.
CUTOFF = 0.3
#: Words between an address and a term that still count as close.
NEAR = 4

#: Second-person words in English, German, French and Spanish.
ADDRESS = frozenset("you your yours yourself du dich dir dein deine ihr euch tu te toi ton ta vous votre tú ti tus usted ustedes vosotros".split())
#: Signs and digits that stand for letters in disguised words.
DISGUISE = str.maketrans("013457@$!", "oieastasi")
_DISGUISED = re.compile(r"[^\W\d_][\d@$!*#]+[^\W\d_]")
_EDGES = string.punctuation + "«»“”„…¿¡"

FEATURES = ["term_rate", "weighted_rate", "distinct_terms", "strongest_term", "near_address", "capital_rate", "punctuation_rate", "disguised_rate", "log_words"]


def _terms(word: str) -> tuple[str, str]:
    """A word, and its beginning marked as such."""
    return word, word[:5] + "*"


def text_features(text: str, lexicon: dict[str, float]) -> list[float]:
    words = [w.strip(_EDGES) for w in text.lower().split()]
    disguised = len(_DISGUISED.findall(text))
    if disguised:
        words = [w.translate(DISGUISE) if not w.isalpha() else w for w in words]
    found = {i: s for i, w in enumerate(words) if (s := max(lexicon.get(w, 0.0), lexicon.get(w[:5] + "*", 0.0)))}
    near = sum(any(w in ADDRESS for w in words[max(0, i - NEAR):i + NEAR + 1]) for i in found)
    n, size = max(len(words), 1), max(len(text), 1)
    capitals = sum(map(str.isupper, text)) if not text.islower() else 0
    marks = len(text) - len(text.translate(_NO_MARKS))
    return [len(found) / n, sum(found.values()) / n, float(len({words[i] for i in found})), max(found.values(), default=0.0),
            near / n, capitals / size, marks / size, disguised / n, float(np.log1p(len(words)))]


_NO_MARKS = str.maketrans("", "", string.punctuation)


def learn_lexicon(labelled: DataFrame) -> dict[str, float]:
    """Terms that mark toxic texts, with the logarithm of their odds; at most ``TERMS`` of them."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            seen: dict[int, Counter] = {0: Counter(), 1: Counter()}
            for text, toxic in zip(rows["text"], rows["toxic"]):
                seen[toxic].update({t for w in set(text.lower().split()) for t in _terms(w.strip(_EDGES)) if len(t) > 2})
            yield pd.DataFrame([(t, seen[1][t], seen[0][t]) for t in seen[0].keys() | seen[1].keys()], columns=["term", "toxic", "clean"])

    n = {r["toxic"]: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    counts = labelled.select("text", "toxic").mapInPandas(count, "term string, toxic long, clean long").groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    odds = F.col("toxic") / n.get(1, 1) / ((F.col("clean") + 0.5) / (n.get(0, 0) + 1))
    best = counts.where(F.col("toxic") >= SUPPORT).withColumn("odds", odds).where(F.col("odds") >= ODDS).orderBy(F.desc("odds"), "term").limit(TERMS)
    return {r["term"]: float(np.log(r["odds"])) for r in best.collect()}


def _featured(texts: DataFrame, lexicon: dict[str, float]) -> DataFrame:
    @F.pandas_udf("array<double>")
    def features(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in batches:
            yield pd.Series([text_features(t, lexicon) for t in part])

    return texts.withColumn("features", array_to_vector(features("text"))).drop("text")


def fit_toxicity(labelled: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Learn from (text, toxic) rows; returns a function that adds ``score`` to a table with a ``text`` (and drops the text).

    Both kinds of labels are dealt over the three learning parts, each text with its copies in one part. Of a kind with fewer than
    ``PARTS`` different texts, every part gets all. A column ``weight``, if there is one, counts rows more than once.
    With labels of one kind only, or none, every text gets that kind's score (1 or 0).
    """
    kinds = [r[0] for r in labelled.select("toxic").distinct().collect()]
    if len(kinds) < 2:
        always = float(max(kinds, default=0))
        return lambda texts: texts.drop("text").withColumn("score", F.lit(always))
    if "weight" not in labelled.columns:
        labelled = labelled.withColumn("weight", F.lit(1.0))
    labelled = labelled.withColumn("text_hash", F.xxhash64("text"))
    kind = Window.partitionBy("toxic")
    dealt = labelled.select("toxic", "text_hash").distinct().select(
        "toxic", "text_hash", (F.row_number().over(kind.orderBy("text_hash")) % PARTS).alias("part"), (F.count("*").over(kind) < PARTS).alias("scarce"))
    labelled = labelled.join(dealt, ["toxic", "text_hash"])
    lexicon = learn_lexicon(labelled.where("part < 4 or scarce"))
    train = stored(_featured(labelled.where("part >= 4 or scarce").select("text", "part", "scarce", "weight", F.col("toxic").cast("double").alias("toxic")), lexicon), "toxicity-features")
    booster = GBTClassifier(featuresCol="features", labelCol="toxic", weightCol="weight", maxDepth=3, maxIter=20, stepSize=0.2, seed=5)
    model = booster.fit(train.where("part < 8 or scarce").coalesce(4))
    raw = lambda rows: model.transform(rows).withColumn("raw", vector_to_array("probability")[1])
    isotonic = IsotonicRegression(featuresCol="raw", labelCol="toxic", weightCol="weight", predictionCol="score")
    calibration = isotonic.fit(raw(train.where("part >= 8 or scarce").coalesce(4)).select("raw", "toxic", "weight"))
    return lambda texts: calibration.transform(raw(_featured(texts, lexicon)))


def labelled_sample(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """text, toxic and weight of about ``sample`` labelled documents, half of them of each kind where there are enough.

    They are picked by a hash of their ids, and weighted so that both kinds count as in all labels.
    Labels without an id or a value are passed over; of contradicting labels of one id, the toxic one counts.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    sizes = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    share = F.when(F.col("toxic") == 1, min(1.0, sample / 2 / sizes.get(1, 1))).otherwise(min(1.0, sample / 2 / sizes.get(0, 1)))
    # the hash keeps the list near ``sample`` rows whatever the number of labels, so it can be sent to every task
    picked = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < share * 1_000_003).withColumn("weight", 1 / share)
    return docs.select("doc_id", full_text().alias("text")).join(F.broadcast(picked), "doc_id").select("text", "toxic", "weight")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learned from three quarters of the labels."""
    docs, away = read_documents(spark, folder), held_out(4, 2)
    labels = spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet").where(~away)
    score = fit_toxicity(stored(labelled_sample(docs, labels), "labelled-texts"))
    scored = score(docs.select("doc_id", away.alias("held_out"), full_text().alias("text")))
    return scored.select("doc_id", "held_out", F.col("score").cast("double").alias("score"), (F.col("score") >= CUTOFF).cast("int").alias("predicted"))
