"""Ranked search for whole texts as queries, term by term with a limited set of accumulators.

Documents are searched in shards. For each query a shard adds up the scores of its
documents term by term, rarest first. At first every document with a term gets an
accumulator. What the terms still to come can add at most is known, so once a
document without an accumulator could no longer reach the k-th best sum, no new
ones are made and only the existing ones are brought up to date. This leaves out
most of the frequent terms' documents, and the results are exact. Queries go to
the tasks in blocks with a bounded number of terms.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telemetra.llm.words import split_words
from telemetra.operators.running import running_sums
from telemetra.session import stage

#: Distinct terms of the queries in a block (one more query may go over it), and words of the documents in a shard.
BLOCK_TERMS, SHARD_WORDS = 1_000_000, 8_000_000


class Query(NamedTuple):
    """A query's terms, rarest first, each with its weight times its number in the query."""

    item: object
    terms: np.ndarray
    weights: np.ndarray


class Postings(NamedTuple):
    """For each term from `starts[term]` on, the documents that have it and what it adds to their scores."""

    starts: np.ndarray
    doc: np.ndarray
    gain: np.ndarray
    most: np.ndarray  #: by term, the largest gain
    size: int  #: number of documents


def _query_terms(items: DataFrame) -> DataFrame:
    """item_id with the distinct `terms` of its text, their `times`, and its `block`."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = split_words(batch.column(1))
            found = [np.unique(words.codes[a:b], return_counts=True) for a, b in zip(words.starts[:-1], words.starts[1:])]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array([[words.distinct[c] for c in codes] for codes, _ in found], pa.list_(pa.string())),
                pa.array([times for _, times in found], pa.list_(pa.int64()))], names=["item_id", "terms", "times"])

    id_type = items.schema["item_id"].dataType.simpleString()
    single = items.where("item_id is not null").groupBy("item_id").agg(F.min(F.col("text").cast("string")).alias("text"))
    terms = single.mapInArrow(count, f"item_id {id_type}, terms array<string>, times array<long>").where("size(terms) > 0")
    terms = terms.withColumn("_part", F.pmod(F.xxhash64("item_id"), F.lit(256)))
    size = F.size("terms").cast("long")
    until = running_sums(stage(terms, "queries"), {"_until": size}, ["_part", "item_id"], F.col("_part"))
    return until.select("item_id", "terms", "times", F.floor((F.col("_until") - size) / BLOCK_TERMS).alias("block"))


def _statistics(docs: DataFrame, vocabulary: dict[str, int]) -> tuple[int, int, np.ndarray]:
    """Documents with words, words of all documents, and documents by term."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        found = np.zeros(len(known) + 2, dtype=np.int64)  # the last two are documents and words
        for batch in batches:
            words = split_words(batch.column(0))
            term = np.array([known.get(w, -1) for w in words.distinct], dtype=np.int64)[words.codes]
            doc = np.repeat(np.arange(batch.num_rows), np.diff(words.starts))[term >= 0]
            once = np.unique(doc * len(known) + term[term >= 0]) % len(known)
            found[:-2] += np.bincount(once, minlength=len(known))
            found[-2:] += [np.count_nonzero(np.diff(words.starts)), len(words.codes)]
        at = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(found[at])], names=["term", "n"])

    total = np.zeros(len(vocabulary) + 2, dtype=np.int64)
    rows = docs.select(F.col("text").cast("string")).mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n"))
    for term, n in rows.collect():  # at most as many rows as the block has terms
        total[term] = n
    return int(total[-2]), int(total[-1]), total[:-2]


def postings(term: np.ndarray, doc: np.ndarray, length_share: np.ndarray, n_terms: int) -> Postings:
    """Postings from the terms of some documents, one entry for each word."""
    size = len(length_share)
    key, times = np.unique(term * size + doc, return_counts=True)
    term, doc = np.divmod(key, size) if size else (key, key)
    gain = 1_000_000_000 * times // (1000 * times + 12 * length_share[doc])
    starts = np.searchsorted(term, np.arange(n_terms + 1))
    most, present = np.zeros(n_terms, dtype=np.int64), np.flatnonzero(np.diff(starts))
    if len(present):
        most[present] = np.maximum.reduceat(gain, starts[present])
    return Postings(starts, doc, gain, most, size)


def search_shard(shard: Postings, query: Query, k: int, floor: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Documents of a shard that may be among the k best, and their scores.

    Holds every document that scores above zero and at least `floor`, unless k
    others of the shard score more.
    """
    terms, weights = query.terms[shard.most[query.terms] > 0], query.weights[shard.most[query.terms] > 0]
    to_come = np.cumsum((weights * shard.most[terms])[::-1])[::-1].tolist()
    score = np.zeros(shard.size, dtype=np.int64)
    kept = None
    for term, weight, rest in zip(terms.tolist(), weights.tolist(), to_come):
        docs, gain = (x[shard.starts[term]:shard.starts[term + 1]] for x in (shard.doc, shard.gain))
        if kept is None:
            least = floor
            if rest < to_come[0] - rest and rest >= floor:  # otherwise no sum can exceed the rest yet
                sums = score[score > 0]
                least = max(floor, np.partition(sums, -k)[-k]) if len(sums) >= k else floor
            if rest < least:
                kept = np.flatnonzero(score)
            else:
                score[docs] += weight * gain
                continue
        if not len(kept):
            break
        at = np.minimum(np.searchsorted(docs, kept), len(docs) - 1)
        has = docs[at] == kept
        score[kept[has]] += weight * gain[at[has]]
    found = np.flatnonzero(score) if kept is None else kept[score[kept] > 0]
    if len(found) > k:
        found = found[score[found] >= np.partition(score[found], -k)[-k]]
    return found, score[found]


def _search(docs: DataFrame, queries: list[Query], vocabulary: dict[str, int], n_docs: int, n_words: int, k: int, item_type: str) -> DataFrame:
    """The k best documents of each task for each query: item_id, doc_id and score."""
    shared = docs.sparkSession.sparkContext.broadcast((queries, vocabulary))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, known = shared.value
        none = np.zeros(0, dtype=np.int64)
        best = [(none, none)] * len(queries)
        parts: list[tuple[np.ndarray, ...]] = []

        def finish() -> None:
            ids, share, size, term = (np.concatenate(x) for x in zip(*parts))
            shard = postings(term, np.repeat(np.arange(len(ids)), size), share, len(known))
            for i, query in enumerate(queries):
                have, scores = best[i]
                found, score = search_shard(shard, query, k, int(scores[-1]) if len(scores) == k else 0)
                if len(found):
                    have, scores = np.concatenate([have, ids[found]]), np.concatenate([scores, score])
                    top = np.lexsort((have, -scores))[:k]
                    best[i] = have[top], scores[top]
            parts.clear()

        for batch in batches:
            words = split_words(batch.column(1))
            term = np.array([known.get(w, -1) for w in words.distinct], dtype=np.int64)[words.codes]
            length = np.diff(words.starts)
            ends = np.concatenate([[0], np.cumsum(term >= 0)])[words.starts]
            parts.append((batch.column(0).to_numpy(), 75 + 25 * length * n_docs // max(1, n_words), np.diff(ends), term[term >= 0]))
            if sum(len(x[3]) for x in parts) >= SHARD_WORDS:
                finish()
        if parts:
            finish()
        item = np.repeat(np.arange(len(queries)), [len(ids) for ids, _ in best])
        yield pa.RecordBatch.from_arrays([
            pa.array([q.item for q in queries]).take(pa.array(item)), *[pa.array(np.concatenate(x)) for x in zip(*best)]], names=["item_id", "doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(search, f"item_id {item_type}, doc_id long, score long")


def ranked_search(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """The k documents with the highest scores above zero for the text of every item.

    Returns item_id, rank from 1, doc_id and score; equal scores rank by doc_id. A
    rare term counts more, and so does one that a document repeats or that makes up
    more of it. Items without words or id have no results; of several texts with one
    item_id the smallest counts. Documents without id take no part, and each row of
    a repeated one counts. doc_id is a whole number.
    """
    docs = docs.where("doc_id is not null")
    item_type = items.schema["item_id"].dataType.simpleString()
    blocks = stage(_query_terms(items), "blocks")
    found = [docs.limit(0).select(F.lit(None).cast(item_type).alias("item_id"), F.col("doc_id").cast("long"), F.lit(0).cast("long").alias("score"))]
    for block in range((blocks.agg(F.max("block")).first()[0] if not blocks.isEmpty() else -1) + 1):
        rows = blocks.where(F.col("block") == block).collect()  # bounded by BLOCK_TERMS
        vocabulary = {t: i for i, t in enumerate(sorted({t for r in rows for t in r.terms}))}
        n_docs, n_words, having = _statistics(docs, vocabulary)
        weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in having.tolist()], dtype=np.int64)
        queries = []
        for row in rows:
            terms = np.array([vocabulary[t] for t in row.terms], dtype=np.int64)
            rarest = np.argsort(having[terms], kind="stable")
            queries.append(Query(row.item_id, terms[rarest], (weight[terms] * np.array(row.times, dtype=np.int64))[rarest]))
        found.append(_search(docs, queries, vocabulary, n_docs, n_words, k, item_type))
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return reduce(DataFrame.unionByName, found).withColumn("rank", rank).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def benchmark_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 documents nearest in wording to every benchmark item."""
    return ranked_search(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
