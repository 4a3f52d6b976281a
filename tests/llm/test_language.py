"""Language shares on small made-up corpora, odd rows and held-out documents."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from plateview.llm import jobs, language

EN = "the weather was cold and the people in the town stayed at home with their children and their dogs"
DE = "das wetter war kalt und die leute in der stadt blieben zuhause mit ihren kindern und ihren hunden"
FR = "le temps était froid et les gens de la ville restaient chez eux avec leurs enfants et leurs chiens"


@pytest.fixture(scope="module")
def model(spark):
    rows = [(EN, "en"), (DE, "de"), (FR, "fr"), (None, "en"), ("unlabelled", None), ("", "de")]
    return language.fit(spark.createDataFrame(rows * 3, "text string, lang string"))


def found(spark, model, texts):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, score string")
    return {r.doc_id: r for r in language.identify(docs, model).collect()}


def test_single_languages_and_mixtures(spark, model):
    out = found(spark, model, [EN, DE.upper(), f"{FR} {EN} {EN} {EN}"])
    assert [out[i].lang_pred for i in range(3)] == ["en", "de", "en"]
    assert out[0].score == 1.0 and len(out[0].languages) == 1
    assert [x["lang"] for x in out[2].languages] == ["en", "fr"]
    assert out[2].score == pytest.approx(0.75, abs=0.06)


def test_texts_without_letters(spark, model):
    out = found(spark, model, [None, "", "  12 + 3 = 15 !", "€€", "漢字"])
    assert [out[i].lang_pred for i in range(4)] == ["und"] * 4
    assert all(out[i].score == 0 and out[i].languages == [] for i in range(4))
    assert out[4].lang_pred in model.languages


def test_a_neighbour_never_changes_a_text(spark, model):
    together = found(spark, model, [EN, "", DE, "z", FR * 400])
    for i, text in enumerate([EN, "", DE, "z", FR * 400]):
        assert found(spark, model, [text])[0].languages == together[i].languages


def test_empty_table(spark, model):
    assert language.identify(spark.createDataFrame([], "text string"), model).count() == 0


def test_shares_add_up():
    rng = np.random.default_rng(1)
    out = language.shares(rng.random((50, 3)), np.array([0, 1, 20]))
    assert np.allclose(out.sum(1), 1)


def test_held_out_accuracy(spark, sf001):
    out = jobs.detect_languages(spark, sf001).where("held_out").join(jobs.read(spark, sf001, "documents"), "doc_id")
    assert out.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95


def test_no_labelled_rows(spark):
    docs = spark.createDataFrame([(1, "some words", None), (2, None, None)], "doc_id long, text string, lang string")
    assert {(r.lang_pred, r.score) for r in language.identify(docs, language.fit(docs)).collect()} == {("und", 0.0)}
