"""Language identification on documents held out from learning, and on odd texts."""

import numpy as np
import pytest

from telemetra.llm import language


def test_held_out_accuracy(spark, small):
    found = language.document_languages(spark, small)
    truth = spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "lang")
    rows = found.join(truth, "doc_id").where("held_out").collect()
    assert len(rows) > 30
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.95 * len(rows)
    assert all(0 <= r.score <= 1 for r in rows)


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(1, "the house and the garden", "en"), (2, "das haus und der garten", "de"), (3, None, "en"),
            (4, "12 %% 34 😀", "de"), (5, "", None), (None, "und der", None), (1, "THE!!! AND??? the", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string")


def test_odd_texts(docs):
    model = language.fit_language_model(docs)
    got = sorted(((r.doc_id or 0, r.lang_pred) for r in language.identify_language(docs, model).collect()))
    assert got == [(0, "de"), (1, "en"), (1, "en"), (2, "de"), (3, "und"), (4, "und"), (5, "und")]


def test_nothing_to_learn_from(docs):
    model = language.fit_language_model(docs.where("false"))
    assert {r.lang_pred for r in language.identify_language(docs, model).collect()} == {"und"}
    assert language.identify_language(docs.where("false"), model).count() == 0


def test_score_is_the_naive_bayes_posterior(docs):
    model = language.fit_language_model(docs)
    grams = language._buckets("das garten")
    total = model.log_probabilities[-1] + sum(model.log_probabilities[g].astype(float) for g in grams)
    want = np.exp(total - total.max())
    (name,), (score,) = language._score(["das garten"], model)
    assert name == model.languages[int(want.argmax())]
    assert score == pytest.approx(want.max() / want.sum())
