import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from verdant.llm import language_id
from verdant.llm.language_id import document_languages, drop_unidentified, fit_language_model, identify_language, letter_features
from verdant.llm.linear_svm import fit_linear_svm
from verdant.llm.personal_data import estimate_reliability, find_personal_data, luhn
from verdant.llm.toxicity import fit_toxicity, toxicity_scores

from tests.llm.conftest import prose, table


@pytest.fixture(scope="module")
def sample(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_held_out_languages(spark, sample):
    truth = spark.read.parquet(f"{sample}/documents.parquet").select("doc_id", "lang")
    found = document_languages(spark, sample).join(truth, "doc_id")
    assert found.where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    assert found.where("score < 0 or score > 1 or score is null").count() == 0


def test_languages_of_odd_rows(odd, none):
    kept = drop_unidentified(odd)
    assert kept.columns == odd.columns
    assert {r.doc_id for r in odd.collect()} - {r.doc_id for r in kept.collect()} == {3, 4, 5, 9}
    assert drop_unidentified(none).count() == 0
    model = fit_language_model(none)
    assert {r[0] for r in odd.select(identify_language(model, F.col("text"))["lang_pred"]).collect()} == {"und"}


def test_copies_count_once_in_the_language_sample(spark):
    # made-up texts: one language is mostly copies of one text, so a share of its rows would hold none or all of them
    rows = [(prose(0, 30), "en")] * 3000 + [(prose(i, 30), "en") for i in range(1, 4)] + [("ß" + prose(100 + i, 30), "de") for i in range(4)]
    texts = spark.createDataFrame(rows, "text string, lang string")
    seen = []
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(language_id, "fit_linear_svm", lambda x, own: seen.append(x) or fit_linear_svm(x, own))
        fit_language_model(texts, sample=20)
    assert all(sorted(map(bytes, x)) == sorted(bytes(letter_features(t)) for t in {t for t, _ in rows}) for x in seen) and seen


def test_texts_stay_when_no_language_is_known(odd):
    unlabelled = odd.withColumn("lang", F.lit(None).cast("string"))
    assert {r.doc_id for r in odd.collect()} - {r.doc_id for r in drop_unidentified(unlabelled).collect()} == {3, 4, 5, 9}


def test_missing_languages_are_filled_in(spark, sample):
    docs = spark.read.parquet(f"{sample}/documents.parquet").select("doc_id", "text", F.col("lang").alias("truth"))
    some = docs.withColumn("lang", F.when(F.col("doc_id") % 4 != 0, F.col("truth")))
    kept = drop_unidentified(some)
    assert kept.where("lang is null").count() == 0 and kept.where("doc_id % 4 != 0 and lang != truth").count() == 0
    assert kept.where("doc_id % 4 = 0").agg(F.avg((F.col("lang") == F.col("truth")).cast("int"))).first()[0] > 0.97


def test_a_language_that_the_text_contradicts_is_replaced(spark, sample):
    docs = spark.read.parquet(f"{sample}/documents.parquet").select("doc_id", "text", F.col("lang").alias("truth"))
    wrong = docs.withColumn("lang", F.when(F.col("doc_id") % 20 == 0, F.when(F.col("truth") == "de", "en").otherwise("de")).otherwise(F.col("truth")))
    kept = drop_unidentified(wrong)
    right = F.avg((F.col("lang") == F.col("truth")).cast("int"))
    assert kept.where("doc_id % 20 = 0").agg(right).first()[0] > 0.5
    assert kept.where("doc_id % 20 != 0").agg(right).first()[0] == 1


def test_languages_found_decide_the_mix(spark):
    # made-up texts: of one source, a tenth is in a small language
    rows = [(i, prose(i, 40), "en" if i % 10 else "de", "web") for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    mixed = corpus_pipeline.mix(spark, docs, "")
    assert mixed.columns == docs.columns and {r.source for r in mixed.collect()} == {"web"}
    assert mixed.where("lang = 'de'").count() > 1.4 * 200 and mixed.where("lang = 'en'").count() < 1800


def test_held_out_toxicity(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    found = toxicity_scores(spark, folder).join(labels, "doc_id").where("held_out").groupBy("toxic").agg(F.avg("predicted").alias("share")).collect()
    share = {r.toxic: r.share for r in found}
    assert share[1] > 0.75 and share[0] < 0.02


@pytest.mark.parametrize("n_toxic", [3, 25])
def test_few_toxic_labels_still_teach(spark, n_toxic):
    # made-up texts: the toxic ones shout
    toxic = [(f"{prose(i, 12).upper()} you glorbax!!!", 1) for i in range(n_toxic)]
    clean = [(prose(1000 + i, 30), 0) for i in range(200)]
    score = fit_toxicity(spark.createDataFrame(toxic + clean, "text string, toxic int"))
    found = score(spark.createDataFrame([(0, prose(5000, 12).upper() + " you glorbax!!!"), (1, prose(5001, 30))], "doc_id long, text string")).collect()
    by_id = {r.doc_id: r.score for r in found}
    assert by_id[0] > 0.5 > 0.1 > by_id[1]


def test_toxicity_without_both_labels(spark, odd):
    one_kind = spark.createDataFrame([("a text", 0), ("another", 0)], "text string, toxic int")
    assert {r.score for r in fit_toxicity(one_kind)(odd.select("doc_id", "text")).collect()} == {0.0}


#: Made-up personal data in the forms that are looked for.
PLAIN = {
    "write to a.b+c@mail.example.com.": ["email:9:31"],
    "@x.com a@b c@d.e@f.g": ["email:11:16"],
    "at 10.0.0.255 or 10.0.0.256 or 1.2.3.4.5": ["ip:3:13", "ip:31:38"],
    "card 4111 1111 1111 1111, not 4111 1111 1111 1112": ["card:5:24"],
    "call +1 (555) 010-0199 now, +12 34": ["phone:5:22"],
    "": [],
}


def test_plain_spans(spark):
    rows = [(i, t, "en", "a") for i, t in enumerate(PLAIN)]
    found = {r.doc_id: [f"{s.kind}:{s.start}:{s.end}" for s in r.spans if s.plain] for r in find_personal_data(table(spark, rows)).collect()}
    assert found == dict(enumerate(PLAIN.values()))
    assert luhn("4111111111111111") and not luhn("4111111111111112")


def test_disguised_address_is_proposed_and_accepted(spark):
    # made-up addresses and numbers
    rows = [(i, f"{prose(i, 8)} email me: joe{i} (at) example (dot) com or call ({200 + i}) 234-56{i:02d}", "en", "a") for i in range(40)]
    found = find_personal_data(table(spark, rows)).collect()
    assert all({s.kind for s in r.spans} == {"email", "phone"} and not r.n_email for r in found)


def test_reliability_follows_agreement():
    belief = estimate_reliability({"++0": 50, "--0": 50, "+-0": 2, "0++": 10, "0--": 10})
    assert belief["++0"] > 0.9 and belief["--0"] < 0.1


def test_personal_data_in_odd_rows(odd, none):
    found = find_personal_data(odd).collect()
    assert len(found) == odd.count() and not any(r.spans for r in found)
    assert find_personal_data(none).count() == 0
