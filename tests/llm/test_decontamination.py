"""Benchmark passages in documents against a search of every window in every text."""

import re

import numpy as np
import pytest

from telemetra.llm import decontamination

DOCS, ITEMS = "doc_id long, text string, window string, _row int", "item_id long, text string, count int"


def words(text):
    return re.findall(r"[0-9a-z\x80-\U0010FFFF]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(docs, items, size):
    out = []
    for doc_id, text, *_ in docs:
        have, hit, ids = words(text), set(), set()
        for item_id, item, *_ in items:
            want = words(item)
            n = min(size, len(want))
            for window in {tuple(want[i:i + n]) for i in range(len(want) - n + 1)} if n and item_id is not None else ():
                for at in range(len(have) - n + 1):
                    if tuple(have[at:at + n]) == window:
                        hit.update(range(at, at + n))
                        ids.add(item_id)
        out.append((doc_id, len(have), sorted(hit), sorted(ids)))
    return sorted(out, key=repr)


def found(spark, docs, items, size=10):
    rows = decontamination.benchmark_passages(spark.createDataFrame(docs, DOCS).repartition(3), spark.createDataFrame(items, ITEMS), size).collect()
    for r in rows:
        assert all(a.stop < b.start for a, b in zip(r.spans, r.spans[1:]))
    return sorted([(r.doc_id, r.n_words, [i for s in r.spans for i in range(s.start, s.stop)], list(r["items"])) for r in rows], key=repr)


def test_passages_of_few_words_everywhere(spark):
    rng = np.random.default_rng(1)
    text = lambda n, kinds: " ".join(f"w{x}" for x in rng.integers(0, kinds, n))
    items = [(i, text(rng.integers(1, 40), 4), 0) for i in range(30)]
    docs = [(i, text(rng.integers(0, 300), 4), "x", 1) for i in range(60)]
    assert found(spark, docs, items, 5) == plain(docs, items, 5)


def test_odd_rows(spark):
    passage = "The quick brown fox, jumps over the lazy dog and then: it sleeps. Ünder the tree"
    items = [(1, passage, 0), (2, passage.upper(), 0), (3, "Só", 0), (4, "two words", 0), (5, None, 0), (6, " .,", 0), (None, passage, 0), (1, "also one", 0)]
    long = "a b c " * 30_000
    docs = [(1, passage, "x", 1), (1, passage, "x", 1), (2, None, "x", 1), (3, "", "x", 1), (None, "two-words", "x", 1), (4, "só SÓ Só", None, 1),
            (5, long + passage[10:] + long, "x", 1), (6, "the quick brown fox jumps over the lazy dog", "x", 1), (7, passage + passage + " also one", "x", 1),
            (8, " " + passage.replace(" ", "\n"), "x", 1)]
    assert found(spark, docs, items) == plain(docs, items, 10)


@pytest.mark.parametrize("docs, items", [([], [(1, "a b", 0)]), ([(1, "a b", "x", 1)], []), ([], [])])
def test_empty_tables(spark, docs, items):
    assert found(spark, docs, items) == plain(docs, items, 10)
