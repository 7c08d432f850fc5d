"""Nearest neighbours against brute force, with ties, clusters and unusable vectors."""

import numpy as np
import pytest

from telemetra.llm import neighbours


def plain(ids, vectors, query, k):
    score = vectors @ vectors[query]
    order = [i for i in np.lexsort((ids, -np.round(score, 12))) if ids[i] != ids[query]]
    return [(int(ids[i]), float(score[i])) for i in order[:k]]


@pytest.fixture(scope="module")
def data():
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 16))
    vectors = centres[rng.integers(0, 12, 6000)] + 0.3 * rng.normal(size=(6000, 16))
    vectors[::7] = vectors[3]
    return np.arange(6000) * 3, vectors


def test_factor_one_is_exact_and_a_larger_one_close(spark, data):
    ids, vectors = data
    rows = [(int(i), [float(x) for x in v]) for i, v in zip(ids, vectors)]
    odd = [(-1, None), (-2, [0.0] * 16), (-3, [float("nan")] * 16), (-4, [None] + [1.0] * 15), (-5, [1.0, 2.0]), (-6, []),
           (None, [1.0] * 16), (-7, [float("inf")] + [0.0] * 15)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = {}
    for r in neighbours.nearest_neighbours(table, table.where("vec_id % 60 = 0 or vec_id < 0"), k=10).orderBy("query_id", "rank").collect():
        assert r.rank == len(got.setdefault(r.query_id, [])) + 1
        got[r.query_id].append((r.vec_id, r.score))
    assert set(got) == {int(i) for i in ids if i % 60 == 0}
    hits = 0
    for q, found in got.items():
        want = plain(ids, vectors, q // 3, 10)
        assert [i for i, _ in found] == [i for i, _ in want]
        assert np.allclose([s for _, s in found], [s for _, s in want])
        near, _ = neighbours.search_shard(ids, vectors, np.array([q]), vectors[[q // 3]], 10, 1.5)
        hits += len({*near[0].tolist()} & {i for i, _ in want})
    assert hits >= 9 * len(got)


def test_few_vectors_and_none(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [2.0, 0.0]), (2, [2.0, 0.0])], "vec_id long, embedding array<float>")
    rows = neighbours.nearest_neighbours(table, table).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.vec_id) for r in rows] == [(0, 1), (0, 2), (1, 2), (1, 0), (2, 1), (2, 0)]
    assert neighbours.nearest_neighbours(table.where("false"), table).count() == 0


def test_repeated_rows_count_once(spark):
    rows = [(i, [1.0, i / 10]) for i in range(6)]
    table = spark.createDataFrame([*rows, rows[0], rows[5]], "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(table, table.where("vec_id in (0, 5)"), k=4).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.rank, r.vec_id) for r in found] == [
        *((0, i + 1, v) for i, v in enumerate((1, 2, 3, 4))), *((5, i + 1, v) for i, v in enumerate((4, 3, 2, 1)))]
