"""Text statistics against a plain count, and the learned rules on texts made up for the test."""

import re
from collections import Counter

import numpy as np
import pytest

from telemetra.llm import quality

ODD = [None, "", " \n\t", "one", "a b c a b c a b c", "x\nx\n\n \ny x\nx", "Ünï côdé 한국어 #|$ !!", "a\xa0b a\xa0b",
       "the cat sat " * 300, "1 2 3\x0b4 5\x1c6", "Q" * 10000]


def count(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    covered = {j for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for j in range(i, i + 3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


@pytest.fixture(scope="module")
def docs(spark):
    rng = np.random.default_rng(1)
    rows = list(enumerate(ODD))
    for i in range(100, 700):
        words = ["".join(rng.choice(list("abcdefgh"), 5)) for _ in range(80)]
        bad = i % 4 == 0
        rows.append((i, " ".join(w.upper() + "!!" if bad and i % 8 else w + "$$$" if bad else w for w in words)))
    return spark.createDataFrame(rows, "doc_id long, text string")


def test_statistics(docs):
    got = {r.doc_id: tuple(r[c] for c in quality.COUNTS) for r in quality.text_statistics(docs).collect()}
    for r in docs.collect():
        assert got[r.doc_id] == count(r.text), r.text


def test_rules_find_bad_documents_they_have_not_seen(spark, docs):
    labels = spark.createDataFrame([(i, int(i % 4 != 0)) for i in range(100, 400)] + [(None, 1), (3, None)],
                                   "doc_id long, quality int")
    statistics = quality.text_statistics(docs)
    rules = quality.fit_quality_rules(statistics, labels)
    assert 1 <= len(rules) <= 3
    kept = {r.doc_id: r.kept for r in quality.judge_quality(statistics, rules).collect()}
    assert all(kept[i] == (i % 4 != 0) for i in range(400, 700))
    assert not any(kept[i] for i in range(len(ODD)))
    assert {r.doc_id for r in quality.keep_good_documents(docs, labels).collect()} == {i for i, k in kept.items() if k}


def test_without_labels_only_the_fixed_checks_hold(spark, docs):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert quality.keep_good_documents(docs, labels).count() == 600
    assert quality.keep_good_documents(docs.where("false"), labels).count() == 0
