"""Ranked search against scores computed for every document and query."""

import math
import re
from collections import Counter

import numpy as np

from telemetra.llm import ranked_search


def words(text):
    return re.findall(r"[0-9a-z\x80-\U0010FFFF]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(docs, items, k):
    bags = [(d, Counter(words(t))) for d, t, *_ in docs if d is not None]
    n_docs, n_words = sum(bool(b) for _, b in bags), sum(b.total() for _, b in bags)
    having = Counter(t for _, b in bags for t in b)
    out = []
    for item, text, *_ in items:
        found = []
        for doc, bag in bags:
            m = 75 + 25 * bag.total() * n_docs // n_words if bag else 0
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * having[t] + 1))) * (10**9 * bag[t] // (1000 * bag[t] + 12 * m))
                        for t in words(text) if bag[t])
            if score > 0:
                found.append((-score, doc))
        out += [(item, i + 1, doc, -score) for i, (score, doc) in enumerate(sorted(found)[:k])]
    return sorted(out)


DOCS, ITEMS = "doc_id long, text string, score int, item_id string", "item_id long, text string, rank int"


def found(spark, docs, items, k=20):
    return sorted(map(tuple, ranked_search.ranked_search(spark.createDataFrame(docs, DOCS).repartition(3), spark.createDataFrame(items, ITEMS), k).collect()))


def texts(rng, count, longest):
    """Made-up texts in which a word is rarer the higher its number."""
    return [" ".join(f"w{x}" for x in (400 * rng.random(rng.integers(0, longest)) ** 4).astype(int)) for _ in range(count)]


def test_many_documents_in_small_shards_and_blocks(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "SHARD_WORDS", 2000)
    monkeypatch.setattr(ranked_search, "BLOCK_TERMS", 150)
    rng = np.random.default_rng(3)
    docs = [(i, t, 1, "x") for i, t in enumerate(texts(rng, 700, 60))]
    items = [(i, t, 1) for i, t in enumerate(texts(rng, 25, 40))]
    assert found(spark, docs, items, 7) == plain(docs, items, 7)


def test_frequent_terms_make_no_new_accumulators():
    rng = np.random.default_rng(4)
    term = np.concatenate([np.zeros(5000), np.repeat(1, 30)]).astype(np.int64)
    doc = np.concatenate([np.arange(5000), rng.choice(5000, 30, replace=False)])
    shard = ranked_search.postings(term, doc, np.full(5000, 100), 2)
    got, score = ranked_search.search_shard(shard, ranked_search.Query(0, np.array([1, 0]), np.array([9000, 10])), 20)
    assert set(got) == set(doc[5000:]) and len(set(score)) == 1


def test_odd_rows(spark):
    docs = [(1, "Same text", 1, "x"), (1, "Same text", 1, "x"), (3, "same TEXT", 1, None), (2, "same-text", 1, "x"), (4, None, 1, "x"), (5, "", 1, "x"),
            (None, "same text", 1, "x"), (6, "Äpfel äpfel " * 40_000 + "same", 1, "x"), (7, "other", 1, "x")]
    items = [(1, "same text same", 0), (2, None, 0), (3, "...", 0), (4, "nowhere", 0), (5, "Äpfel", 0)]
    assert found(spark, docs, items, 3) == plain(docs, items, 3)
    assert found(spark, docs, items + [(None, "same", 0), (1, "text", 0)], 3) == plain(docs, items, 3)


def test_empty_tables(spark):
    assert found(spark, [], [(1, "a", 0)]) == found(spark, [(1, "a", 1, "x")], []) == found(spark, [], []) == []
