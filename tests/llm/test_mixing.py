"""The source mixture against the sharing rule written out in plain Python."""

import pytest

from telemetra.llm import mixing


def shares(sizes, weights=(1, 2, 3), most=3):
    """Targets by repeated resharing, source by source."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % 3] for i, s in enumerate(order)}
    target, free, left = {}, set(order), sum(sizes.values())
    while free:
        total = sum(weight[s] for s in free)
        above = {s for s in free if left * weight[s] / total > most * sizes[s]}
        if not above:
            return target | {s: left * weight[s] / total for s in free}
        for s in above:
            target[s] = most * sizes[s]
            left -= target[s]
        free -= above
    return target


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, "w \t" * (i * 7 % 40), ["a", "b", "Z", "é", None, "tiny"][min(i % 11, 5) if i % 97 else 4], 1)
            for i in range(3000)]
    rows += [(i, "big text here", "b", 1) for i in range(3000, 6000)]
    rows += [(5, None, "a", 1), (5, None, "a", 1), (None, "one two", "a", 1), (9000, "", "only empty", 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, taken long")


def test_sources_meet_their_targets(docs):
    rows = mixing.mix_sources(docs.withColumn("size", mixing.word_count())).collect()
    assert len(rows) == docs.count()
    size, taken, target = {}, {}, {}
    for r in rows:
        assert 0 <= r.taken <= 3 * r.size
        size[r.source] = size.get(r.source, 0) + r.size
        taken[r.source] = taken.get(r.source, 0) + r.taken
        target[r.source] = r.target
    want = shares(size)
    for s in size:
        assert target[s] == pytest.approx(want[s])
        assert abs(taken[s] - want[s]) <= 2, s


def test_documents_are_repeated_and_cut(docs):
    taken, words = {}, {}
    for r in mixing.mix_sources(docs.withColumn("size", mixing.word_count())).collect():
        taken[r.doc_id] = taken.get(r.doc_id, 0) + r.taken
    out = mixing.mixed_documents(docs)
    assert out.columns == docs.columns
    for r in out.collect():
        words[r.doc_id] = words.get(r.doc_id, 0) + len(r.text.split())
    assert words == {i: n for i, n in taken.items() if n}


def test_reruns_agree_and_empty_tables_stay_empty(docs):
    first, second = (sorted(map(str, mixing.mixed_documents(docs).collect())) for _ in range(2))
    assert first == second
    assert mixing.mixed_documents(docs.where("false")).count() == 0
