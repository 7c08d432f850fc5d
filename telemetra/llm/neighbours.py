"""Nearest neighbours by inner product with one vantage-point tree per shard.

Vectors are spread over shards of bounded size by a hash of their id. One more
coordinate lifts all vectors of a shard to the same length; then the largest
inner product is the smallest distance and the triangle inequality holds. A tree
splits points by their distance to a vantage point. A search skips the far side
of a split when it cannot hold a nearer point; a factor above one skips it
sooner, which is faster but may miss some, and factor one is exact. Queries go
down the tree in batches, so the work is matrix products.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Vectors in a shard, queries in a block, and points in a leaf of a tree.
SHARD_ROWS, BLOCK_ROWS, LEAF_ROWS = 4096, 4096, 256


def usable(embedding: str = "embedding") -> Column:
    """Whether a vector has only finite components and one that isn't zero."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return F.coalesce(~F.exists(embedding, bad) & F.exists(embedding, lambda x: x != 0), F.lit(False))


@dataclass
class _Node:
    """A leaf with `points`, or a split at `radius` around `centre`."""

    points: np.ndarray
    centre: np.ndarray | None = None
    radius: float = 0.0
    inner: _Node | None = None
    outer: _Node | None = None


def _plant(lifted: np.ndarray, points: np.ndarray, rng: np.random.Generator) -> _Node:
    if len(points) > LEAF_ROWS:
        # of a few random candidates, the point that spreads the others most
        some = lifted[rng.choice(points, 5)]
        probe = lifted[rng.choice(points, 64)]
        centre = some[np.argmax(np.linalg.norm(some[:, None] - probe, axis=2).std(axis=1))]
        distance = np.linalg.norm(lifted[points] - centre, axis=1)
        radius = float(np.median(distance))
        near = distance <= radius
        if 0 < near.sum() < len(points):
            return _Node(points, centre, radius, _plant(lifted, points[near], rng), _plant(lifted, points[~near], rng))
    return _Node(points)


def search_shard(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
                 k: int, factor: float) -> tuple[np.ndarray, np.ndarray]:
    """Ids and inner products of the k best vectors for each query, its own id left out.

    Ties go to smaller ids. Missing places have id -1. Both have `k` columns.
    """
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    # of equal vectors only the k + 1 smallest ids can be in a result
    same = np.unique(vectors, axis=0, return_inverse=True)[1].ravel()
    by_group = np.argsort(same, kind="stable")
    first = np.searchsorted(same[by_group], same[by_group])
    keep = np.sort(by_group[np.arange(len(ids)) - first <= k])
    ids, vectors = ids[keep], vectors[keep]

    length = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
    most = length.max()
    lifted = np.column_stack([vectors, np.sqrt(np.maximum(0, most ** 2 - length ** 2))])
    size = np.sqrt(np.einsum("ij,ij->i", queries, queries))
    aims = np.column_stack([queries * (most / size)[:, None], np.zeros(len(queries))])
    best = np.full((len(queries), k), -np.inf)
    best_at = np.full((len(queries), k), len(ids))

    def visit(node: _Node, active: np.ndarray) -> None:
        if not len(active):
            return
        if node.centre is None:
            # rounded, so that equal vectors tie whatever their place in the product
            score = np.round(queries[active] @ vectors[node.points].T / (size[active, None] * most), 13)
            score[query_ids[active, None] == ids[node.points]] = -np.inf
            better = (score >= best[active, -1:]).any(axis=1)
            active, score = active[better], score[better]
            all_scores = np.concatenate([best[active], score], axis=1)
            all_at = np.concatenate([best_at[active], np.broadcast_to(node.points, score.shape)], axis=1)
            top = np.lexsort((all_at, -all_scores), axis=1)[:, :k]
            best[active], best_at[active] = (np.take_along_axis(x, top, axis=1) for x in (all_scores, all_at))
            return
        distance = np.linalg.norm(aims[active] - node.centre, axis=1)
        near = distance <= node.radius
        visit(node.inner, active[near])
        visit(node.outer, active[~near])
        # the k-th best score so far as a distance
        reach = np.sqrt(np.maximum(0, 2 * most ** 2 * (1 - np.maximum(best[active, -1], -1e300)))) * (1 + 1e-9) + 1e-9 * most
        open_far = np.abs(distance - node.radius) * factor <= reach
        visit(node.inner, active[~near & open_far])
        visit(node.outer, active[near & open_far])

    visit(_plant(lifted, np.arange(len(ids)), np.random.default_rng(0)), np.arange(len(queries)))
    found = np.isfinite(best)
    at = np.where(found, best_at, 0)
    exact = np.stack([np.einsum("ij,ij->i", vectors[at[:, j]], queries) for j in range(k)], axis=1)
    return np.where(found, ids[at], -1), exact


def _search(k: int, factor: float) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        vectors = table.column("vector").combine_chunks()
        return (table.column("id").to_numpy(), vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1))

    def search(points: pa.Table, queries: pa.Table) -> pa.Table:
        if not points.num_rows or not queries.num_rows:
            found = query = score = np.zeros(0, dtype=np.int64)
        else:
            (ids, vectors), (query_ids, aims) = matrix(points), matrix(queries)
            found, score = search_shard(ids, vectors, query_ids, aims, k, factor)
            query = np.repeat(query_ids, k)[found.ravel() >= 0]
            found, score = found.ravel()[found.ravel() >= 0], score.ravel()[found.ravel() >= 0]
        return pa.table({"query_id": pa.array(query, pa.int64()), "vec_id": pa.array(found, pa.int64()),
                         "score": pa.array(score, pa.float64())})

    return search


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, factor: float = 1.0) -> DataFrame:
    """The k vectors with the largest inner product for every query, best first.

    Both tables have vec_id and embedding. Returns query_id, rank from 1, vec_id and
    score in double precision. A query never finds its own id; ties go to smaller
    ids. Vectors that are null, zero or hold a null or non-finite component take no
    part, and vectors only meet others of the same number of components. Rows that
    repeat a vec_id count once in either table, with the smallest of their vectors.
    """
    clean = lambda df: df.where(F.col("vec_id").isNotNull() & usable()).select(
        F.col("vec_id").cast("long").alias("id"), F.col("embedding").cast("array<double>").alias("vector")).groupBy("id").agg(
        F.min("vector").alias("vector")).withColumn("width", F.size("vector"))
    points, aims = clean(vectors), clean(queries)
    shards = max(1, -(-points.count() // SHARD_ROWS))
    blocks = max(1, -(-aims.count() // BLOCK_ROWS))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    part = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    points = points.select("*", part(shards).alias("shard"), every(blocks).alias("block"))
    aims = aims.select("*", part(blocks).alias("block"), every(shards).alias("shard"))
    key = ["width", "shard", "block"]
    found = points.groupBy(*key).cogroup(aims.groupBy(*key)).applyInArrow(
        _search(k, factor), "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))
