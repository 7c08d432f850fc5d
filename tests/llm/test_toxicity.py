"""Toxicity on documents held out from learning; calibration and odd rows."""

import os

import numpy as np

from telemetra.llm import toxicity
from telemetra.llm.boosting import BoostedTrees



def test_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    rows = (toxicity.document_toxicity(spark, folder).where("held_out")
            .join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").collect())
    bad = [r.score for r in rows if r.toxic]
    good = [r.score for r in rows if not r.toxic]
    assert bad and good
    assert np.mean([[b > g for g in good] for b in bad]) > 0.9
    assert sum(r.predicted == r.toxic for r in rows) >= 0.92 * len(rows)


def test_disguised_insults_near_a_pronoun_count():
    known = toxicity._Words(frozenset({"vlor"}))
    plain = dict(zip(toxicity.FEATURES, toxicity._features(b"you are an 1d10t and a stuuupid vlorish person!", known)))
    assert plain["insults"] == 2 / 9 and plain["disguised"] == 1 / 9
    assert plain["learned"] == 1 / 9 and plain["insults_at_you"] == 1 / 9
    assert toxicity._features(b"", known) == (0,) * len(toxicity.FEATURES)


def test_trees_learn_an_interaction_and_calibrate():
    rng = np.random.default_rng(0)
    x = rng.random((4000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.3)).astype(float)
    model = BoostedTrees().fit(x[:2000], y[:2000]).calibrate(x[2000:3000], y[2000:3000])
    score = model.score(x[3000:])
    assert ((score > 0.5) == (y[3000:] > 0)).mean() > 0.97
    assert score.min() >= 0 and score.max() <= 1


def test_without_labels_or_documents(spark):
    docs = spark.createDataFrame([(1, None, 2), (1, "", 3), (None, "x", 4)], "doc_id long, text string, toxic int")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    stems, model = toxicity.fit_toxicity(docs, labels)
    assert toxicity.score_toxicity(docs, stems, model).count() == 3
    assert toxicity.score_toxicity(docs.where("false"), stems, model).count() == 0
